"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a standalone query over views named after the landed tables
(``farmer_submissions``, ``retailer_submissions``, ``farmer_codebook``,
``retailer_codebook``). It is written independently of the Spark code, as
plain set-based SQL, and the test suite compares each job with it.

Rounding is half to even on the scaled double: ``round_even(x * 10^d, 0) / 10^d``.
DuckDB divides by zero to infinity, so every divisor goes through ``nullif``.
Means and percentiles of 1-dp values are taken over integer tenths, so ties
round the same way whatever the summation order.
"""

from __future__ import annotations

YEAR_COLS = (
    "ofp_valuenearestyear", "ofp_valuemiddleyear", "ofp_valuefurthestyear",
    "ofp_profit_nearestyear", "ofp_profitmiddleyear", "ofp_profitfurthestyear",
    "ofp_loss_nearestyear", "ofp_loss_middleyear", "ofp_loss_furthestyear",
)
_NAN_FIX = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in YEAR_COLS + ("duration",))


def _current(table: str) -> str:
    """CTEs ``cur`` (latest version per submission, NaN as null) and ``con`` (consenting)."""
    return f"""
WITH cur AS (
    SELECT * REPLACE ({_NAN_FIX})
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY submission_key ORDER BY exported_at DESC) = 1
),
con AS (SELECT * FROM cur WHERE consent IS DISTINCT FROM 0)"""


def _b(c: str) -> str:
    return f"(CASE WHEN {c} = 1 THEN 100.0 ELSE 0.0 END)::DOUBLE"


def _lookup(c: str, pts: dict) -> str:
    whens = " ".join(f"WHEN {c} = {k} THEN {v}" for k, v in pts.items())
    return f"(CASE {whens} ELSE 0 END)::DOUBLE"


def _check(boxes: list[tuple[str, float]], filled: bool = False) -> str:
    terms = [f"{'coalesce(' + c + ', 0)' if filled else c} * {p}::DOUBLE" for c, p in boxes]
    return "(" + " + ".join(terms) + ")"


def _first(c: str, pts: list[tuple[str, float]]) -> str:
    whens = " ".join(f"WHEN contains({c}, '{k}') THEN {v}" for k, v in pts)
    return f"(CASE WHEN {c} IS NULL THEN 100 {whens} ELSE 0 END)::DOUBLE"


def _rnd(x: str, d: int) -> str:
    s = 10 ** d
    return f"(round_even(({x}) * {s}.0::DOUBLE, 0) / {s}.0::DOUBLE + 0.0)"


_FARMER_ANSWERS = f"""
fa AS (
    SELECT submission_key, project, phase_pl, client_pl, mfid_key, pts_bk, ee_reg, primary_resp_name_final,
        CASE WHEN cms_marketprod = 1 AND cms_sellinput = 1
                 THEN (cms_loyals + cms_loyalp) / nullif(2 * cms_network, 0) * 100
             WHEN cms_marketprod = 1 THEN cms_loyals / nullif(cms_network, 0) * 100
             WHEN cms_sellinput = 1 THEN cms_loyalp / nullif(cms_network, 0) * 100
             ELSE 0 END::DOUBLE AS cms_loyal_network,
        {_b('cms_offer_credit')} AS cms_offer_credit_sc,
        {_check([('pts_records_reg', 5), ('pts_records_support', 0), ('pts_records_tax', 15), ('pts_records_bank', 5),
                 ('pts_records_contract_supplier', 10), ('pts_records_network_reg', 17.5),
                 ('pts_records_contract_buyer', 10), ('pts_records_prod_license', 0),
                 ('pts_records_sale_invoice', 12.5), ('pts_records_purch_invoice', 12.5),
                 ('pts_records_bills', 12.5)])} AS pts_records_sc,
        {_b('pts_bk')} AS pts_bk_sc,
        {_lookup('pts_bk_how', {1: 25, 2: 100, 3: 50})} AS pts_bk_how_sc,
        {_check([('pts_ledger_cash', 20), ('pts_ledger_sales', 15), ('pts_ledger_expense', 15),
                 ('pts_ledger_asset', 10), ('pts_ledger_inv', 10), ('pts_ledger_bus_ledger', 15),
                 ('pts_ledger_credit_ledger', 15)], True)} AS pts_ledger_sc,
        {_check([('pts_fs_cash', 25), ('pts_fs_pl', 50), ('pts_fs_bs', 25)])} AS pts_fs_sc,
        (coalesce(app_acct, 0) * 5 + coalesce(app_tracing, 0) * 5 + coalesce(app_inv, 0) * 20
         + coalesce(app_cpayment, 0) * 5 + coalesce(app_fpayment, 0) * 20 + coalesce(app_gps, 0) * 5
         + coalesce(app_onlineaccess, 0) * 10 + coalesce(app_ict_s, 0) * 15 + coalesce(app_ict_c, 0) * 15
         + coalesce(app97, 0) * 0 + app_none * 0)::DOUBLE AS pts_tdiapps_sc,
        {_b('pp_goals')} AS pp_goals_sc, {_b('pp_ap')} AS pp_ap_sc, {_b('pp_written')} AS pp_written_sc,
        {_b('pp_ap_budget')} AS pp_ap_budget_sc,
        {_lookup('pts_ledger_update', {1: 100, 2: 75, 3: 25})} AS rm_ledger_update_sc,
        {_check([('rm_locked', 10), ('rm_security', 5), ('rm_safe', 5), ('rm_budget', 10), ('rm_inventory', 17.5),
                 ('rm_cash', 17.5), ('rm_reserves', 15), ('rm_succession', 20), ('rm_writtencash', 0),
                 ('rm_writteninvent', 0), ('rm_v_insurance', 0), ('rm_h_insurance', 0), ('rm_p_insurance', 0),
                 ('rm_l_insurance', 0), ('rm_storage', 0), ('rm_97_insurance', 0)], True)[:-1]}
            + rm_none * 0) AS rm_sc,
        {_b('ee_reg')} AS rm_reg_sc, {_b('ee_training')} AS rm_training_sc, {_b('ee_group')} AS rm_group_sc,
        {_b('ee_otherbusiness')} AS rm_otherbusiness_sc,
        {_lookup('pts_inventory', {1: 25, 2: 100, 3: 50, 4: 25})} AS rm_inventory_sc,
        {_b('ofp_acct')} AS ofp_acct_sc, {_b('ofp_borrowed')} AS ofp_borrowed_sc,
        (CASE WHEN ofp_profit_nearestyear IS NOT NULL THEN 100 ELSE 0 END)::DOUBLE AS ofp_profit_nearestyear_sc,
        {_first('ofp_current_fin', [('2', 100), ('3', 80), ('5', 70), ('6', 70)])} AS ofp_current_fin_sc,
        {_b('ofp_bankacct')} AS ofp_bankacct_sc,
        {_check([('ofp_income_margins_prod', 25), ('ofp_income_margins_inputs', 25), ('ofp_income_salary', 20),
                 ('ofp_income_trainingfees', 15), ('ofp_income_govt', 15), ('ofp_income_97', 0)])} AS ofp_income_sc
    FROM con
),
fw AS (
    SELECT *,
        cms_loyal_network * 0.75::DOUBLE AS cms_loyal_network_scw, cms_offer_credit_sc * 0.25::DOUBLE AS cms_offer_credit_scw,
        pts_records_sc * 0.20::DOUBLE AS pts_records_scw, pts_bk_sc * 0.20::DOUBLE AS pts_bk_scw,
        pts_bk_how_sc * 0.025::DOUBLE AS pts_bk_how_scw, pts_ledger_sc * 0.30::DOUBLE AS pts_ledger_scw,
        pts_fs_sc * 0.125::DOUBLE AS pts_fs_scw, pts_tdiapps_sc * 0.15::DOUBLE AS pts_tdiapps_scw,
        pp_goals_sc * 0.25::DOUBLE AS pp_goals_scw, pp_ap_sc * 0.25::DOUBLE AS pp_ap_scw,
        pp_written_sc * 0.25::DOUBLE AS pp_written_scw, pp_ap_budget_sc * 0.25::DOUBLE AS pp_ap_budget_scw,
        rm_ledger_update_sc * 0.20::DOUBLE AS rm_ledger_update_scw, rm_sc * 0.30::DOUBLE AS rm_scw,
        rm_reg_sc * 0.15::DOUBLE AS rm_reg_scw, rm_training_sc * 0.025::DOUBLE AS rm_training_scw,
        rm_group_sc * 0.025::DOUBLE AS rm_groups_scw, rm_otherbusiness_sc * 0.10::DOUBLE AS rm_otherbusiness_scw,
        rm_inventory_sc * 0.20::DOUBLE AS rm_inventory_scw,
        ofp_acct_sc * 0.20::DOUBLE AS ofp_acct_scw, ofp_borrowed_sc * 0.20::DOUBLE AS ofp_borrowed_scw,
        ofp_profit_nearestyear_sc * 0.10::DOUBLE AS ofp_profit_nearestyear_scw,
        ofp_current_fin_sc * 0.20::DOUBLE AS ofp_current_fin_scw, ofp_bankacct_sc * 0.10::DOUBLE AS ofp_bankacct_scw,
        ofp_income_sc * 0.20::DOUBLE AS ofp_income_scw
    FROM fa
),
fc AS (
    SELECT *,
        {_rnd('(coalesce(cms_loyal_network_scw, 0) + coalesce(cms_offer_credit_scw, 0)) * 0.20::DOUBLE', 1)} AS cms_categ_scw,
        {_rnd('(coalesce(pts_records_scw, 0) + coalesce(pts_bk_scw, 0) + coalesce(pts_bk_how_scw, 0) + coalesce(pts_ledger_scw, 0) + coalesce(pts_fs_scw, 0) + coalesce(pts_tdiapps_scw, 0)) * 0.20::DOUBLE', 1)} AS pts_categ_scw,
        {_rnd('(coalesce(pp_goals_scw, 0) + coalesce(pp_ap_scw, 0) + coalesce(pp_written_scw, 0) + coalesce(pp_ap_budget_scw, 0)) * 0.20::DOUBLE', 1)} AS pp_categ_scw,
        {_rnd('(coalesce(rm_ledger_update_scw, 0) + coalesce(rm_scw, 0) + coalesce(rm_reg_scw, 0) + coalesce(rm_training_scw, 0) + coalesce(rm_groups_scw, 0) + coalesce(rm_otherbusiness_scw, 0) + coalesce(rm_inventory_scw, 0)) * 0.20::DOUBLE', 1)} AS rm_categ_scw,
        {_rnd('(coalesce(ofp_acct_scw, 0) + coalesce(ofp_borrowed_scw, 0) + coalesce(ofp_profit_nearestyear_scw, 0) + coalesce(ofp_current_fin_scw, 0) + coalesce(ofp_bankacct_scw, 0) + coalesce(ofp_income_scw, 0)) * 0.20::DOUBLE', 1)} AS ofp_categ_scw
    FROM fw
),
ft AS (
    SELECT *, {_rnd('cms_categ_scw + pts_categ_scw + pp_categ_scw + rm_categ_scw + ofp_categ_scw', 1)} AS total_sc
    FROM fc
),
fs AS (
    SELECT *,
        CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
             WHEN pts_bk = 1 THEN 'Passes conditionality check'
             WHEN pts_bk = 0 THEN 'FAILS conditionality check - cannot score above 66 because does not do bookkeeping'
             ELSE '0' END AS cc_bk,
        CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
             WHEN ee_reg = 1 THEN 'Passes conditionality check'
             WHEN ee_reg = 0 THEN 'FAILS conditionality check - cannot score above 66 because not officially registred'
             ELSE '0' END AS cc_reg,
        CASE WHEN total_sc > 66 AND (pts_bk = 0 OR ee_reg = 0) THEN 66.0 ELSE total_sc END::DOUBLE AS total_sc_final
    FROM ft
)"""

FARMER_SCORES_CTE = _current("farmer_submissions") + "," + _FARMER_ANSWERS

FARMER_CATEGORY_SCORES_SQL = FARMER_SCORES_CTE + """
SELECT submission_key, cms_categ_scw, pts_categ_scw, pp_categ_scw, rm_categ_scw, ofp_categ_scw, total_sc FROM fs"""

FARMER_CONDITIONALITY_SQL = FARMER_SCORES_CTE + """
SELECT submission_key, total_sc, cc_bk, cc_reg, total_sc_final FROM fs"""

FARMER_ANSWER_SCORES_SQL = FARMER_SCORES_CTE + """
SELECT submission_key, cms_loyal_network, cms_offer_credit_sc, pts_records_sc, pts_bk_sc, pts_bk_how_sc,
    pts_ledger_sc, pts_fs_sc, pts_tdiapps_sc, pp_goals_sc, pp_ap_sc, pp_written_sc, pp_ap_budget_sc,
    rm_ledger_update_sc, rm_sc, rm_reg_sc, rm_training_sc, rm_group_sc, rm_otherbusiness_sc, rm_inventory_sc,
    ofp_acct_sc, ofp_borrowed_sc, ofp_profit_nearestyear_sc, ofp_current_fin_sc, ofp_bankacct_sc, ofp_income_sc
FROM fs"""


def _mean10(c: str) -> str:
    """Mean of 1-dp values over exact integer tenths."""
    return f"(sum(round_even({c} * 10.0, 0)::HUGEINT)::DOUBLE / nullif(count({c}) * 10.0, 0))"


def _q10(c: str, q: float, d: int) -> str:
    """Percentile of 1-dp values over integer tenths, rounded half to even to d decimals."""
    p = f"quantile_cont(round_even({c} * 10.0, 0), {q})"
    return f"(round_even({p}, 0) / 10.0 + 0.0)" if d == 1 else f"(round_even({p} / 10.0, 0) + 0.0)"


def _var10(c: str) -> str:
    """Sample variance of 1-dp values from exact integer sums of tenths."""
    t = f"round_even({c} * 10.0, 0)::HUGEINT"
    return (f"((count({c})::HUGEINT * sum({t} * {t}) - sum({t}) * sum({t}))::DOUBLE"
            f" / nullif((count({c}) * (count({c}) - 1))::DOUBLE * 100.0, 0))")


def _stats(cohort: str) -> str:
    parts = []
    for src, name in (("cms_categ_scw", "cms_categ"), ("pts_categ_scw", "pts_categ"), ("pp_categ_scw", "pp_categ"),
                      ("rm_categ_scw", "rm_categ"), ("ofp_categ_scw", "ofp_categ"), ("total_sc", "total_sc")):
        parts += [
            f"{_rnd(_mean10(src), 0)} AS {name}_avg",
            f"{_rnd(f'min({src})', 0)} AS {name}_min",
            f"{_rnd(f'max({src})', 0)} AS {name}_max",
            f"{_q10(src, 0.5, 0)} AS {name}_median",
            f"{_rnd(f'coalesce({_var10(src)}, 0)', 0)} AS {name}_variance",
        ]
    for src, name in (("cms_categ_scw", "cms_categ"), ("pts_categ_scw", "pts_categ"), ("pp_categ_scw", "pp_categ"),
                      ("rm_categ_scw", "rm_categ"), ("ofp_categ_scw", "ofp_categ"),
                      ("total_sc_final", "total_sc_final")):
        parts.append(f"{_q10(src, 0.75, 1)} AS {name}_topq")
    return f"SELECT {cohort}, count(*) AS n_respondents, " + ", ".join(parts) + f" FROM fs GROUP BY {cohort}"


FARMER_COHORT_SCORE_STATS_SQL = FARMER_SCORES_CTE + "\n" + _stats("project, phase_pl")
FARMER_CLIENT_SCORE_STATS_SQL = FARMER_SCORES_CTE + "\n" + _stats("client_pl, phase_pl")

FARMER_SCORE_VS_COHORT_SQL = FARMER_SCORES_CTE + f""",
st AS (
    SELECT project, phase_pl, {_rnd(_mean10('total_sc'), 0)} AS total_sc_avg,
        {_q10('total_sc_final', 0.75, 1)} AS total_sc_final_topq
    FROM fs GROUP BY project, phase_pl
)
SELECT s.submission_key, s.project, s.phase_pl, s.total_sc_final,
    CASE WHEN s.total_sc_final <= 33 THEN 'Red' WHEN s.total_sc_final <= 66 THEN 'Yellow' ELSE 'Green' END
        AS total_sc_categ,
    st.total_sc_avg, st.total_sc_final_topq
FROM fs s JOIN st USING (project, phase_pl)"""

COHORT_TRAFFIC_LIGHT_COUNTS_SQL = FARMER_SCORES_CTE + """,
col AS (
    SELECT project, phase_pl,
        CASE WHEN total_sc_final <= 33 THEN 'Red' WHEN total_sc_final <= 66 THEN 'Yellow' ELSE 'Green' END
            AS total_sc_categ
    FROM fs
)
SELECT project, phase_pl, total_sc_categ, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY project, phase_pl) AS share
FROM col GROUP BY project, phase_pl, total_sc_categ"""

RESPONDENT_PHASE_PROGRESS_SQL = FARMER_SCORES_CTE + """
SELECT project, mfid_key,
    count(*) FILTER (WHERE phase_pl = 'Baseline') AS n_baseline,
    count(*) FILTER (WHERE phase_pl = 'Midline') AS n_midline,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Baseline') AS baseline_score,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Midline') AS midline_score,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Midline')
        - avg(total_sc_final) FILTER (WHERE phase_pl = 'Baseline') AS change
FROM fs WHERE mfid_key IS NOT NULL AND phase_pl IN ('Baseline', 'Midline')
GROUP BY project, mfid_key
HAVING count(*) FILTER (WHERE phase_pl = 'Baseline') > 0 AND count(*) FILTER (WHERE phase_pl = 'Midline') > 0"""

CONSENTING_SUBMISSIONS_SQL = _current("farmer_submissions") + """
SELECT submission_key, project, phase_pl, mfid_key, consent FROM con"""

SURVEY_DATES_SQL = _current("farmer_submissions") + """
SELECT submission_key,
    strftime(try_strptime(starttime, '%b %-d, %Y %-I:%M:%S %p'), '%d/%m/%Y') AS startdate,
    strftime(try_strptime(endtime, '%b %-d, %Y %-I:%M:%S %p'), '%d/%m/%Y') AS enddate
FROM cur"""

COHORT_MEAN_DURATION_SQL = _current("farmer_submissions") + """,
a AS (SELECT project, phase_pl, (sum(round_even(duration * 1000000.0, 0)::HUGEINT)::DOUBLE / nullif(count(duration) * 1000000.0, 0)) AS duration_seconds_avg FROM cur GROUP BY project, phase_pl)
SELECT project, phase_pl, duration_seconds_avg,
    CASE WHEN duration_seconds_avg IS NULL THEN NULL ELSE
        lpad((floor(duration_seconds_avg / 3600)::BIGINT % 24)::VARCHAR, 2, '0') || ':' ||
        lpad((floor(duration_seconds_avg / 60)::BIGINT % 60)::VARCHAR, 2, '0') || ':' ||
        lpad((floor(duration_seconds_avg)::BIGINT % 60)::VARCHAR, 2, '0') END AS duration_survey_avg
FROM a"""

ENUMERATOR_MEAN_DURATION_SQL = _current("farmer_submissions") + """,
a AS (
    SELECT project, phase_pl, enumerator, count(*) AS n_interviews, (sum(round_even(duration * 1000000.0, 0)::HUGEINT)::DOUBLE / nullif(count(duration) * 1000000.0, 0)) AS duration_seconds_avg
    FROM cur WHERE enumerator IS NOT NULL GROUP BY project, phase_pl, enumerator
)
SELECT project, phase_pl, enumerator, n_interviews, duration_seconds_avg,
    CASE WHEN duration_seconds_avg IS NULL THEN NULL ELSE
        lpad((floor(duration_seconds_avg / 3600)::BIGINT % 24)::VARCHAR, 2, '0') || ':' ||
        lpad((floor(duration_seconds_avg / 60)::BIGINT % 60)::VARCHAR, 2, '0') || ':' ||
        lpad((floor(duration_seconds_avg)::BIGINT % 60)::VARCHAR, 2, '0') END AS duration_enum_avg
FROM a"""


def _trends(measure: str, near: str, mid: str, far: str) -> str:
    n, m, f = (f"nullif({c}, 0)" for c in (near, mid, far))
    return f"""
        {_rnd(f'({n} - {m}) / {m}', 3)} AS {measure}_trend_mid_near,
        {_rnd(f'({m} - {f}) / {f}', 3)} AS {measure}_trend_far_mid,
        {_rnd(f'({n} - {f}) / {f}', 3)} AS {measure}_trend_far_near"""


def _trend_avg(measure: str) -> str:
    cols = [f"{measure}_trend_{k}" for k in ("far_near", "far_mid", "mid_near")]
    s = " + ".join(f"coalesce({c}, 0)" for c in cols)
    n = " + ".join(f"({c} IS NOT NULL)::INT" for c in cols)
    return f"{_rnd(f'({s}) / nullif({n}, 0)', 3)}"


def _financial_trends(table: str, heads: str, sales_head: str, fallback: str) -> str:
    def yrs(a, b, c):
        return f"(({a} IS NOT NULL AND {a} <> 0)::INT + ({b} IS NOT NULL AND {b} <> 0)::INT + ({c} IS NOT NULL AND {c} <> 0)::INT)"

    def mean(a, b, c):
        s = " + ".join(f"coalesce(nullif({x}, 0), 0)" for x in (a, b, c))
        return _rnd(f"({s}) / nullif({yrs(a, b, c)}, 0)", 1)

    sales = ("ofp_valuenearestyear", "ofp_valuemiddleyear", "ofp_valuefurthestyear")
    profit = ("ofp_profit_nearestyear", "ofp_profitmiddleyear", "ofp_profitfurthestyear")
    loss = ("ofp_loss_nearestyear", "ofp_loss_middleyear", "ofp_loss_furthestyear")

    def desc(m, refused):
        fb = fallback.format(m=m)
        return (f"CASE WHEN {refused} = 99 THEN 'Refused to answer' WHEN {m}_trend_avg > 0 THEN 'Increase' "
                f"WHEN {m}_trend_avg = 0 THEN 'No Change' WHEN {m}_trend_avg < 0 THEN 'Decrease' ELSE '{fb}' END")

    return _current(table) + f""",
t AS (
    SELECT *,
        {_rnd(f'nullif(ofp_valuenearestyear, 0) / nullif({heads}, 0)', 1)} AS {sales_head},
        {_rnd(f'nullif(ofp_profit_nearestyear, 0) / nullif({heads}, 0)', 1)} AS profit_per_nfarmer,
        {_rnd(f'nullif(ofp_loss_nearestyear, 0) / nullif({heads}, 0)', 1)} AS loss_per_nfarmer,
        {yrs(*sales)} AS sales_data_years, {yrs(*profit)} AS profit_data_years, {yrs(*loss)} AS loss_data_years,
        {mean(*profit)} AS profit_avg, {mean(*loss)} AS loss_avg,
        {_trends('sales', *sales)}, {_trends('profit', *profit)}, {_trends('loss', *loss)}
    FROM con
),
u AS (SELECT *, {_trend_avg('sales')} AS sales_trend_avg, {_trend_avg('profit')} AS profit_trend_avg,
        {_trend_avg('loss')} AS loss_trend_avg FROM t)
SELECT submission_key, {sales_head}, profit_per_nfarmer, loss_per_nfarmer, sales_data_years, profit_data_years,
    loss_data_years, profit_avg, loss_avg,
    sales_trend_mid_near, sales_trend_far_mid, sales_trend_far_near, sales_trend_avg,
    {desc('sales', 'ofp_valuenearestyear_refused')} AS sales_trend_desc,
    profit_trend_mid_near, profit_trend_far_mid, profit_trend_far_near, profit_trend_avg,
    {desc('profit', 'ofp_profit_nearestyear_refused')} AS profit_trend_desc,
    loss_trend_mid_near, loss_trend_far_mid, loss_trend_far_near, loss_trend_avg,
    {desc('loss', 'ofp_loss_nearestyear_refused')} AS loss_trend_desc
FROM u"""


FARMER_FINANCIAL_TRENDS_SQL = _financial_trends(
    "farmer_submissions", "cms_network", "sales_per_nfarmer", "Insufficient {m} financial data"
)
RETAILER_FINANCIAL_TRENDS_SQL = _financial_trends(
    "retailer_submissions", "cs_customer", "sale_per_customer", "Insufficient financial data"
)

FARMER_LOYALTY_RATIOS_SQL = _current("farmer_submissions") + f"""
SELECT submission_key,
    {_rnd('cms_loyalp / nullif(cms_network, 0) * 100', 1)} AS total_rtloyal_network_inputs,
    {_rnd('cms_loyalp_women / nullif(cms_loyalp, 0) * 100', 1)} AS female_rtloyal_network_inputs,
    {_rnd('cms_loyalp_men / nullif(cms_loyalp, 0) * 100', 1)} AS male_rtloyal_network_inputs,
    {_rnd('cms_loyals / nullif(cms_network, 0) * 100', 1)} AS total_rtloyal_network_product,
    {_rnd('cms_loyals_women / nullif(cms_loyals, 0) * 100', 1)} AS female_rtloyal_network_product,
    {_rnd('cms_loyals_men / nullif(cms_loyals, 0) * 100', 1)} AS male_rtloyal_network_product
FROM con"""

RETAILER_LOYALTY_RATIOS_SQL = _current("retailer_submissions") + f"""
SELECT submission_key,
    {_rnd('cs_loyal / nullif(cs_customer, 0)', 1)} AS loyal_customer_ratio,
    {_rnd('cs_loyal_women / nullif(cs_loyal, 0) * 100', 1)} AS loyal_female_customer_ratio,
    {_rnd('(cs_loyal - cs_loyal_women) / nullif(cs_loyal, 0) * 100', 1)} AS loyal_male_customer_ratio
FROM con"""


def _both_forms(body: str) -> str:
    """The same select over both forms, tagged with ``form``."""
    parts = []
    for form in ("farmer", "retailer"):
        parts.append(f"SELECT * FROM ({_current(form + '_submissions')} {body.format(form=form)})")
    return "\nUNION ALL\n".join(parts)


CASH_RESERVE_AND_BANK_YEARS_SQL = _both_forms(f"""
SELECT '{{form}}' AS form, submission_key,
    {_rnd('coalesce(ofp_cash_amnt, 0) / nullif(ofp_monthlyexp, 0)', 1)} AS monthscashreserve,
    2024 - ofp_bankacct_years AS bankyear
FROM con""")

RETAILER_SKIP_LOGIC_SQL = _current("retailer_submissions") + """
SELECT submission_key, pp_goals,
    CASE WHEN pp_goals = 0 THEN 0 ELSE pp_ap END::DOUBLE AS pp_ap,
    CASE WHEN pp_goals = 0 THEN 0 ELSE pp_written END::DOUBLE AS pp_written,
    pp_ap_budget
FROM con"""

READ_CODEBOOK_SQL = """
SELECT 'farmer' AS form, original_name AS variable, choice_labels AS choice_list, value, "Label" AS label
FROM farmer_codebook
UNION ALL
SELECT 'retailer', name, choice_list, value, label FROM retailer_codebook"""

_BOOKS = """
WITH book AS (
    SELECT 'farmer' AS form, original_name AS variable, choice_labels AS choice_list, value, "Label" AS label
    FROM farmer_codebook
    UNION ALL
    SELECT 'retailer', name, choice_list, value, label FROM retailer_codebook
)"""

CODEBOOK_CONFLICTS_SQL = _BOOKS + """
SELECT form, variable, value, count(*) AS n_rows, count(DISTINCT label) AS n_labels
FROM book WHERE value IS NOT NULL
GROUP BY form, variable, value HAVING count(DISTINCT label) >= 2"""

CLASSIFY_CODEBOOK_SQL = _BOOKS + """,
cls AS (
    SELECT DISTINCT form, variable,
        CASE WHEN choice_list IN ('yesno_label', 'yesno') THEN 'yesno' ELSE 'yesno99' END AS class
    FROM book WHERE choice_list IN ('yesno_label', 'yesno', 'yesno99_label', 'yesno99')
)
SELECT form, variable, class FROM cls
UNION ALL
SELECT DISTINCT form, variable, 'other' FROM book b
WHERE NOT EXISTS (SELECT 1 FROM cls c WHERE c.form = b.form AND c.variable = b.variable)"""

SALES_OVER_COHORT_HEADS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({_current(form + '_submissions')}
SELECT '{form}' AS form, submission_key,
    {_rnd(f'nullif(ofp_valuenearestyear, 0) / nullif(sum({heads}) OVER (PARTITION BY project, phase_pl), 0)', 1)}
        AS sales_avg
FROM con)"""
    for form, heads in (("farmer", "cms_network"), ("retailer", "cs_customer"))
)

COHORT_TRUCK_PRESENCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({_current(form + '_submissions')}
SELECT '{form}' AS form, {key} AS cohort, phase_pl,
    CASE WHEN bool_or(coalesce(ofp_asset_truck = 1, false)) THEN 'Yes' ELSE 'No' END AS truck_label
FROM con GROUP BY {key}, phase_pl)"""
    for form, key in (("farmer", "client_pl"), ("retailer", "project"))
)


def _headcount(table: str, p: str) -> str:
    groups = ("empl_paid", "empl", "empl_unpaid", "manager")
    conds = ", ".join(
        f"CASE WHEN {g}_men = 0 AND {g}_women = 0 THEN 1 ELSE 0 END AS {p}_{g}_condition" for g in groups
    )
    labels = ", ".join(
        f"CASE WHEN {p}_{g}_condition = 1 THEN 'Not available' ELSE '' END AS {p}_{g}_condition_label"
        for g in groups
    )
    return _current(table) + f""",
h AS (
    SELECT submission_key,
        {p}_empl_men AS empl_men, {p}_empl_women AS empl_women,
        coalesce({p}_empl_unpaid_men, 0) AS empl_unpaid_men, coalesce({p}_empl_unpaid_women, 0) AS empl_unpaid_women,
        coalesce({p}_manager_men, 0) AS manager_men, coalesce({p}_manager_women, 0) AS manager_women,
        {p}_empl_men - coalesce({p}_empl_unpaid_men, 0) AS empl_paid_men,
        {p}_empl_women - coalesce({p}_empl_unpaid_women, 0) AS empl_paid_women
    FROM con
),
c AS (SELECT *, {conds} FROM h)
SELECT submission_key, empl_paid_men AS {p}_empl_paid_men, empl_paid_women AS {p}_empl_paid_women,
    {p}_empl_paid_condition, {p}_empl_condition, {p}_empl_unpaid_condition, {p}_manager_condition, {labels}
FROM c"""


FARMER_HEADCOUNT_FLAGS_SQL = _headcount("farmer_submissions", "cms")
RETAILER_HEADCOUNT_FLAGS_SQL = _headcount("retailer_submissions", "cs")

REVIEW_CONSENT_SQL = _current("farmer_submissions") + """
SELECT submission_key, project, phase_pl, enumerator, mfid_key, consent, primary_resp_name_final,
    businessname_final FROM cur"""


_RETAILER_ANSWERS = f"""
sk AS (
    SELECT * REPLACE (
        CASE WHEN pp_goals = 0 THEN 0 ELSE pp_ap END::DOUBLE AS pp_ap,
        CASE WHEN pp_goals = 0 THEN 0 ELSE pp_written END::DOUBLE AS pp_written)
    FROM con
),
ra AS (
    SELECT submission_key, project, phase_pl, rtid_key, pts_bk, ee_reg, primary_resp_name_final,
        (cs_loyal / nullif(cs_customer, 0) * 100)::DOUBLE AS cs_loyal_customer,
        {_b('cs_offer_credit')} AS cs_offer_credit_sc,
        {_check([('pts_records_reg', 10), ('pts_records_tax', 12.5), ('pts_records_bank', 5),
                 ('pts_records_contract_supplier', 15), ('pts_records_contract_buyer', 2.5),
                 ('pts_records_prod_license', 10), ('pts_records_sale_invoice', 15),
                 ('pts_records_purch_invoice', 15), ('pts_records_bills', 15)])} AS pts_records_sc,
        {_b('pts_bk')} AS pts_bk_sc,
        {_lookup('pts_bk_how', {1: 25, 2: 100, 3: 50})} AS pts_bk_how_sc,
        {_check([('pts_ledger_cash', 20), ('pts_ledger_sales', 15), ('pts_ledger_expense', 15),
                 ('pts_ledger_asset', 10), ('pts_ledger_inv', 10), ('pts_ledger_credit', 15),
                 ('pts_ledger_payable', 15)], True)} AS pts_ledger_sc,
        {_b('pts_fs_audit')} AS pts_fs_audit_sc,
        {_check([('pts_fs_cash', 25), ('pts_fs_pl', 50), ('pts_fs_bs', 25)])} AS pts_fs_sc,
        {_check([('app_acct', 5), ('app_tracing', 5), ('app_inv', 20), ('app_cpayment', 5), ('app_fpayment', 20),
                 ('app_gps', 5), ('app_onlineaccess', 10), ('app_ict_s', 15), ('app_ict_c', 15), ('app97', 0)],
                True)} AS pts_tdiapps_sc,
        {_b('pp_goals')} AS pp_goals_sc, {_b('pp_ap')} AS pp_ap_sc, {_b('pp_written')} AS pp_written_sc,
        {_b('pp_ap_budget')} AS pp_ap_budget_sc,
        {_lookup('pts_ledger_update', {1: 100, 2: 75, 3: 25})} AS rmee_ledger_update_sc,
        {_check([('rm_locked', 5), ('rm_security', 5), ('rm_safe', 5), ('rm_reserves', 15), ('rm_succession', 15),
                 ('rm_cash', 15), ('rm_inventory', 10), ('rm_budget', 10), ('rm_writtencash', 10),
                 ('rm_writteninvent', 10), ('rm_v_insurance', 0), ('rm_h_insurance', 0), ('rm_p_insurance', 0),
                 ('rm_l_insurance', 0), ('rm_storage', 0), ('rm_97_insurance', 0)], True)} AS rmee_sc,
        {_b('ee_reg')} AS rmee_reg_sc, {_b('ee_training')} AS rmee_training_sc, {_b('ee_group')} AS rmee_group_sc,
        {_b('ee_otherbusiness')} AS rmee_otherbusiness_sc,
        {_lookup('pts_inventory', {1: 25, 2: 100, 3: 100, 4: 50})} AS rmee_inventory_sc,
        {_b('ofp_acct')} AS ofp_acct_sc, {_b('ofp_borrowed')} AS ofp_borrowed_sc,
        (CASE WHEN ofp_profit_nearestyear IS NOT NULL THEN 100 ELSE 0 END)::DOUBLE AS ofp_profit_nearestyear_sc,
        {_first('ofp_current_fin', [('2', 100), ('5', 90), ('3', 80), ('6', 70)])} AS ofp_current_fin_sc,
        {_b('ofp_bankacct')} AS ofp_bankacct_sc,
        {_check([('ofp_income_margins_prod', 5), ('ofp_income_margins_inputs', 55), ('ofp_income_salary', 25),
                 ('ofp_income_custom_fees', 5), ('ofp_income_interest', 10), ('ofp_income_97', 0)])} AS ofp_income_sc
    FROM sk
),
rc AS (
    SELECT *,
        {_rnd('(coalesce(cs_loyal_customer * 0.60::DOUBLE, 0) + coalesce(cs_offer_credit_sc * 0.40::DOUBLE, 0)) * 0.20::DOUBLE', 1)} AS cs_categ_scw,
        {_rnd('(coalesce(pts_records_sc * 0.15::DOUBLE, 0) + coalesce(pts_bk_sc * 0.10::DOUBLE, 0) + coalesce(pts_bk_how_sc * 0.05::DOUBLE, 0) + coalesce(pts_ledger_sc * 0.30::DOUBLE, 0) + coalesce(pts_fs_audit_sc * 0.10::DOUBLE, 0) + coalesce(pts_fs_sc * 0.15::DOUBLE, 0) + coalesce(pts_tdiapps_sc * 0.15::DOUBLE, 0)) * 0.20::DOUBLE', 1)} AS pts_categ_scw,
        {_rnd('(coalesce(pp_goals_sc * 0.25::DOUBLE, 0) + coalesce(pp_ap_sc * 0.25::DOUBLE, 0) + coalesce(pp_written_sc * 0.25::DOUBLE, 0) + coalesce(pp_ap_budget_sc * 0.25::DOUBLE, 0)) * 0.20::DOUBLE', 1)} AS pp_categ_scw,
        {_rnd('(coalesce(rmee_ledger_update_sc * 0.20::DOUBLE, 0) + coalesce(rmee_sc * 0.35::DOUBLE, 0) + coalesce(rmee_reg_sc * 0.10::DOUBLE, 0) + coalesce(rmee_training_sc * 0.05::DOUBLE, 0) + coalesce(rmee_group_sc * 0.05::DOUBLE, 0) + coalesce(rmee_otherbusiness_sc * 0.05::DOUBLE, 0) + coalesce(rmee_inventory_sc * 0.20::DOUBLE, 0)) * 0.20::DOUBLE', 1)} AS rmee_categ_scw,
        {_rnd('(coalesce(ofp_acct_sc * 0.15::DOUBLE, 0) + coalesce(ofp_borrowed_sc * 0.25::DOUBLE, 0) + coalesce(ofp_profit_nearestyear_sc * 0.15::DOUBLE, 0) + coalesce(ofp_current_fin_sc * 0.15::DOUBLE, 0) + coalesce(ofp_bankacct_sc * 0.15::DOUBLE, 0) + coalesce(ofp_income_sc * 0.15::DOUBLE, 0)) * 0.20::DOUBLE', 1)} AS ofp_categ_scw
    FROM ra
),
rt AS (
    SELECT *, {_rnd('cs_categ_scw + pts_categ_scw + pp_categ_scw + rmee_categ_scw + ofp_categ_scw', 1)} AS total_sc
    FROM rc
),
rs AS (
    SELECT *,
        CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
             WHEN pts_bk = 1 THEN 'Passes conditionality check'
             WHEN pts_bk = 0 THEN 'FAILS conditionality check - cannot score above 66 because does not do bookkeeping'
             ELSE '0' END AS cc_bk,
        CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
             WHEN ee_reg = 1 THEN 'Passes conditionality check'
             WHEN ee_reg = 0 THEN 'FAILS conditionality check - cannot score above 66 because not officially registred'
             ELSE '0' END AS cc_reg,
        CASE WHEN total_sc > 66 AND (pts_bk = 0 OR ee_reg = 0) THEN 66.0 ELSE total_sc END::DOUBLE AS total_sc_final
    FROM rt
)"""

RETAILER_SCORES_CTE = _current("retailer_submissions") + "," + _RETAILER_ANSWERS

RETAILER_ANSWER_SCORES_SQL = RETAILER_SCORES_CTE + """
SELECT submission_key, cs_loyal_customer, cs_offer_credit_sc, pts_records_sc, pts_bk_sc, pts_bk_how_sc,
    pts_ledger_sc, pts_fs_audit_sc, pts_fs_sc, pts_tdiapps_sc, pp_goals_sc, pp_ap_sc, pp_written_sc, pp_ap_budget_sc,
    rmee_ledger_update_sc, rmee_sc, rmee_reg_sc, rmee_training_sc, rmee_group_sc, rmee_otherbusiness_sc,
    rmee_inventory_sc, ofp_acct_sc, ofp_borrowed_sc, ofp_profit_nearestyear_sc, ofp_current_fin_sc, ofp_bankacct_sc,
    ofp_income_sc
FROM rs"""

RETAILER_CATEGORY_SCORES_SQL = RETAILER_SCORES_CTE + """
SELECT submission_key, cs_categ_scw, pts_categ_scw, pp_categ_scw, rmee_categ_scw, ofp_categ_scw, total_sc FROM rs"""

RETAILER_CONDITIONALITY_SQL = RETAILER_SCORES_CTE + """
SELECT submission_key, total_sc, cc_bk, cc_reg, total_sc_final FROM rs"""


def _retailer_stats() -> str:
    parts = []
    named = (("cs_categ_scw", "cs_categ"), ("pts_categ_scw", "pts_categ"), ("pp_categ_scw", "pp_categ"),
             ("rmee_categ_scw", "rm_categ"), ("ofp_categ_scw", "ofp_categ"))
    for src, name in named + (("total_sc", "total_sc"),):
        parts += [
            f"{_rnd(_mean10(src), 0)} AS {name}_avg",
            f"{_rnd(f'min({src})', 0)} AS {name}_min",
            f"{_rnd(f'max({src})', 0)} AS {name}_max",
            f"{_q10(src, 0.5, 0)} AS {name}_median",
            f"{_rnd(f'coalesce({_var10(src)}, 0)', 0)} AS {name}_variance",
        ]
    for src, name in named + (("total_sc_final", "total_sc_final"),):
        parts.append(f"{_q10(src, 0.75, 1)} AS {name}_topq")
    return "SELECT project, phase_pl, count(*) AS n_respondents, " + ", ".join(parts) + " FROM rs GROUP BY project, phase_pl"


RETAILER_COHORT_SCORE_STATS_SQL = RETAILER_SCORES_CTE + "\n" + _retailer_stats()

RETAILER_PHASE_PROGRESS_SQL = RETAILER_SCORES_CTE + """
SELECT project, rtid_key,
    count(*) FILTER (WHERE phase_pl = 'Baseline') AS n_baseline,
    count(*) FILTER (WHERE phase_pl = 'Midline') AS n_midline,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Baseline') AS baseline_score,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Midline') AS midline_score,
    avg(total_sc_final) FILTER (WHERE phase_pl = 'Midline')
        - avg(total_sc_final) FILTER (WHERE phase_pl = 'Baseline') AS change
FROM rs WHERE rtid_key IS NOT NULL AND phase_pl IN ('Baseline', 'Midline')
GROUP BY project, rtid_key
HAVING count(*) FILTER (WHERE phase_pl = 'Baseline') > 0 AND count(*) FILTER (WHERE phase_pl = 'Midline') > 0"""

PROJECT_FORM_SCORE_OVERVIEW_SQL = FARMER_SCORES_CTE + "," + _RETAILER_ANSWERS.replace("FROM con", "FROM rcon").replace(
    "sk AS (", "rcur AS (SELECT * FROM retailer_submissions QUALIFY row_number() OVER "
    "(PARTITION BY submission_key ORDER BY exported_at DESC) = 1),\nrcon AS (SELECT * REPLACE (CASE WHEN "
    "isnan(ofp_profit_nearestyear) THEN NULL ELSE ofp_profit_nearestyear END AS ofp_profit_nearestyear) "
    "FROM rcur WHERE consent IS DISTINCT FROM 0),\nsk AS (", 1) + f""",
f AS (SELECT project, phase_pl, count(*) AS n, {_mean10('total_sc_final')} AS a FROM fs GROUP BY ALL),
r AS (SELECT project, phase_pl, count(*) AS n, {_mean10('total_sc_final')} AS a FROM rs GROUP BY ALL)
SELECT coalesce(f.project, r.project) AS project, coalesce(f.phase_pl, r.phase_pl) AS phase_pl,
    coalesce(f.n, 0) AS n_farmer, coalesce(r.n, 0) AS n_retailer, f.a AS farmer_score_avg,
    r.a AS retailer_score_avg, f.a - r.a AS gap
FROM f FULL OUTER JOIN r ON f.project = r.project AND f.phase_pl = r.phase_pl"""

SCORE_BANDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({cte}
SELECT '{form}' AS form, submission_key, total_sc, total_sc_final,
    CASE WHEN total_sc <= 33 THEN 'Basic Performance' WHEN total_sc <= 66 THEN 'Moderate Performance'
         ELSE 'Top Performance' END AS bd_ALP_scorce,
    CASE WHEN total_sc <= 33 THEN 'Bottom 1/3' WHEN total_sc <= 66 THEN 'Middle 1/3' ELSE 'Top 1/3' END
        AS bd_project_top_scorce,
    CASE WHEN total_sc_final <= 33 THEN 'Red' WHEN total_sc_final <= 66 THEN 'Yellow' ELSE 'Green' END
        AS total_sc_categ,
    CASE WHEN total_sc_final <= 33 THEN 'Very immature, needs basic systems and mgmt practices'
         WHEN total_sc_final <= 66 THEN 'Average application of mgmt systems and practices, can improve operational and financial performance'
         ELSE 'Top performer, areas for improvement' END AS total_sc_desc,
    CASE WHEN total_sc_final <= 100.0 / 3 THEN 'Basic Performance'
         WHEN total_sc_final >= 200.0 / 3 THEN 'Top Performance' ELSE 'Moderate Performance' END
        AS total_sc_grouping
FROM {final})"""
    for form, cte, final in (("farmer", FARMER_SCORES_CTE, "fs"), ("retailer", RETAILER_SCORES_CTE, "rs"))
)


def _labels(kind: str) -> str:
    """Long labels per (form, submission, variable), for yes/no lists or decoded variables."""
    out = []
    for form, table, yes, yes99, name, lst, dk in (
        ("farmer", "farmer_submissions", "yesno_label", "yesno99_label", "original_name", "choice_labels", []),
        ("retailer", "retailer_submissions", "yesno", "yesno99", "name", "choice_list",
         ["ofp_acct", "ofp_bankacct", "ofp_borrowed"]),
    ):
        label_col = '"Label"' if form == "farmer" else "label"
        cur = _current(table)
        book = f"(SELECT {name} AS variable, {lst} AS choice_list, value, {label_col} AS label FROM {form}_codebook)"
        doubles = (f"(SELECT column_name FROM information_schema.columns WHERE table_name = '{table}' "
                   f"AND data_type = 'DOUBLE')")
        skip = ("(SELECT * REPLACE (CASE WHEN pp_goals = 0 THEN 0 ELSE pp_ap END AS pp_ap, "
                "CASE WHEN pp_goals = 0 THEN 0 ELSE pp_written END AS pp_written) FROM con)")
        answers = skip if (form, kind) == ("retailer", "yesno") else "con"
        long = ("num AS (SELECT submission_key, "
                f"TRY_CAST(COLUMNS(* EXCLUDE (submission_key, exported_at)) AS DOUBLE) FROM {answers}),\n"
                "allv AS (SELECT * FROM num UNPIVOT INCLUDE NULLS "
                "(code FOR variable IN (COLUMNS(* EXCLUDE (submission_key))))),\n"
                "long AS (SELECT * FROM allv WHERE variable IN (SELECT variable FROM vars))")
        if kind == "yesno":
            dk_list = ", ".join(f"'{v}'" for v in dk) or "NULL"
            out.append(f"""SELECT * FROM ({cur},
b AS {book},
y99 AS (SELECT DISTINCT variable FROM b WHERE choice_list = '{yes99}'),
vars AS (SELECT DISTINCT variable FROM b WHERE choice_list IN ('{yes}', '{yes99}')
         AND variable IN {doubles}),
{long}
SELECT '{form}' AS form, submission_key, variable, code,
    CASE WHEN code = 1 THEN 'Yes' WHEN code = 0 THEN 'No'
         WHEN code = 99 AND variable IN (SELECT variable FROM y99)
             THEN CASE WHEN variable IN ({dk_list}) THEN 'Do not know' ELSE 'I don''t know' END
         ELSE 'N/A' END AS label
FROM long)""")
        else:
            out.append(f"""SELECT * FROM ({cur},
b AS {book},
vars AS (SELECT DISTINCT variable FROM b WHERE variable IN {doubles}
         AND variable NOT IN (SELECT variable FROM b WHERE choice_list IN ('{yes}', '{yes99}'))),
good AS (SELECT variable, value, min(label) AS label FROM b GROUP BY variable, value
         HAVING count(DISTINCT label) <= 1),
{long}
SELECT '{form}' AS form, l.submission_key, l.variable, l.code, g.label
FROM long l LEFT JOIN good g ON g.variable = l.variable AND g.value IS NOT DISTINCT FROM l.code)""")
    return "\nUNION ALL\n".join(out)


YES_NO_LABELS_SQL = _labels("yesno")
DECODE_LABELS_SQL = _labels("decode")


def _tc(c: str) -> str:
    """Title case: blanks collapsed and trimmed, first letter of each letter run upper, rest lower."""
    t = f"trim(regexp_replace(coalesce({c}, ''), '[\\t\\n\\v\\f\\r \\x{{85}}\\p{{Z}}]+', ' ', 'g'))"
    return (f"array_to_string(list_transform(string_split({t}, ''), lambda x, i: CASE WHEN regexp_matches(x, '\\p{{L}}') "
            f"AND (i = 1 OR NOT regexp_matches(string_split({t}, '')[i - 1], '\\p{{L}}')) THEN upper(x) ELSE lower(x) END), '')")


_TC_COLS = ("project", "enumerator", "resp_sex_pl", "assessor_pl", "phase_pl", "primary_resp_name_final",
            "businessname_final", "admin1_final", "admin2_final", "admin3_final", "admin4_final", "cms_credit97")

TITLE_CASE_FIELDS_SQL = _current("farmer_submissions") + f"""
SELECT submission_key, {", ".join(f"{_tc(c)} AS {c}" for c in _TC_COLS)},
    {_tc('admin3_final')} || ', ' || {_tc('admin4_final')} AS location_combine
FROM cur"""

FARMER_WEIGHTED_SCORES_SQL = FARMER_SCORES_CTE + """
SELECT submission_key, cms_loyal_network_scw, cms_offer_credit_scw, pts_records_scw, pts_bk_scw, pts_bk_how_scw,
    pts_ledger_scw, pts_fs_scw, pts_tdiapps_scw, pp_goals_scw, pp_ap_scw, pp_written_scw, pp_ap_budget_scw,
    rm_ledger_update_scw, rm_scw, rm_reg_scw, rm_training_scw, rm_groups_scw, rm_otherbusiness_scw,
    rm_inventory_scw, ofp_acct_scw, ofp_borrowed_scw, ofp_profit_nearestyear_scw, ofp_current_fin_scw,
    ofp_bankacct_scw, ofp_income_scw
FROM fs"""

FARMER_FINAL_SCORES_SQL = FARMER_SCORES_CTE + f"""
SELECT submission_key, project, phase_pl, cms_categ_scw, pts_categ_scw, pp_categ_scw, rm_categ_scw, ofp_categ_scw,
    total_sc_final, {_tc('primary_resp_name_final')} AS primary_resp_name_final, mfid_key
FROM fs"""

RETAILER_FINAL_SCORES_SQL = RETAILER_SCORES_CTE + f"""
SELECT submission_key, project, phase_pl, cs_categ_scw, pts_categ_scw, pp_categ_scw, rmee_categ_scw, ofp_categ_scw,
    total_sc_final, {_tc('primary_resp_name_final')} AS primary_resp_name_final, rtid_key
FROM rs"""

ANSWER_FLAGS_SQL = _current("farmer_submissions") + """
SELECT submission_key,
    CASE WHEN pts_inventory IS NULL THEN 'N/A' ELSE 'Yes' END AS pts_inventory_yesno,
    CASE WHEN coalesce(app_acct, 0) + coalesce(app_tracing, 0) + coalesce(app_inv, 0) + coalesce(app_cpayment, 0)
              + coalesce(app_fpayment, 0) + coalesce(app_gps, 0) + coalesce(app_onlineaccess, 0)
              + coalesce(app_ict_s, 0) + coalesce(app_ict_c, 0) >= 1 THEN 1.0 ELSE 0.0 END AS tdiapps_yesno,
    CASE WHEN coalesce(app_acct, 0) + coalesce(app_tracing, 0) + coalesce(app_inv, 0) + coalesce(app_cpayment, 0)
              + coalesce(app_fpayment, 0) + coalesce(app_gps, 0) + coalesce(app_onlineaccess, 0)
              + coalesce(app_ict_s, 0) + coalesce(app_ict_c, 0) >= 1 THEN 'Yes' ELSE 'No' END AS tdiapps_yesno_label,
    CASE WHEN coalesce(pts_ledger_cash, 0) + coalesce(pts_ledger_sales, 0) + coalesce(pts_ledger_expense, 0)
              + coalesce(pts_ledger_asset, 0) + coalesce(pts_ledger_inv, 0) + coalesce(pts_ledger_bus_ledger, 0)
              + coalesce(pts_ledger_credit_ledger, 0) >= 1 THEN 1.0 ELSE 0.0 END AS pts_ledger_yesno,
    CASE WHEN coalesce(pts_ledger_cash, 0) + coalesce(pts_ledger_sales, 0) + coalesce(pts_ledger_expense, 0)
              + coalesce(pts_ledger_asset, 0) + coalesce(pts_ledger_inv, 0) + coalesce(pts_ledger_bus_ledger, 0)
              + coalesce(pts_ledger_credit_ledger, 0) >= 1 THEN 'Yes' ELSE 'No' END AS pts_ledger_yesno_label,
    CASE WHEN pts_records_reg IS NOT NULL AND pts_records_support IS NOT NULL AND pts_records_tax IS NOT NULL
              AND pts_records_bank IS NOT NULL AND pts_records_contract_supplier IS NOT NULL
              AND pts_records_network_reg IS NOT NULL AND pts_records_contract_buyer IS NOT NULL
              AND pts_records_prod_license IS NOT NULL AND pts_records_sale_invoice IS NOT NULL
              AND pts_records_purch_invoice IS NOT NULL AND pts_records_bills IS NOT NULL
              AND 1 IN (pts_records_reg, pts_records_tax, pts_records_bank, pts_records_contract_supplier,
                        pts_records_network_reg, pts_records_contract_buyer, pts_records_sale_invoice,
                        pts_records_purch_invoice, pts_records_bills)
         THEN 'Yes' ELSE 'No' END AS pts_records,
    CASE WHEN pts_ledger_update <= 100 THEN 'Yes' ELSE 'N/A' END AS pts_ledger_update_yesno
FROM con"""

_TRUCKS = ("97", "s", "m", "l", "vl")
TRUCK_LABELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM ({_current(form + '_submissions')}
SELECT '{form}' AS form, submission_key,
    {", ".join(f"coalesce({fmt.format(c='trucksize_' + t)}, 'N/A') AS trucksize_{t}_label" for t in _TRUCKS)}
FROM con)"""
    for form, fmt in (("farmer", "{c}::VARCHAR"), ("retailer", "round_even({c}, 0)::BIGINT::VARCHAR"))
)


def _area(size: str, unit: str, factors: dict) -> str:
    whens = " ".join(f"WHEN {unit} = {k} THEN {size} * {'NULL' if v is None else repr(v) + '::DOUBLE'}"
                     for k, v in factors.items())
    return f"(CASE {whens} ELSE {size} END)"


def _land(form: str, factors: dict) -> str:
    other = 97 in factors and factors[97] is None

    def text(area, known, raw, unit):
        shown = f"coalesce({area}::VARCHAR, '')"
        if other:
            shown = (f"CASE WHEN {unit} = 97 THEN coalesce({raw}::VARCHAR || '{unit}97', '') ELSE {shown} END")
        return f"CASE WHEN {known} = 1 THEN {shown} ELSE '' END"

    sheds = "[shed_size_1, shed_size_2, shed_size_3, shed_size_4, shed_size_5]"
    return f"""SELECT * FROM ({_current(form + '_submissions')},
a AS (
    SELECT submission_key, land_comm_know, land_ag_know, ofp_asset_shed_size_know, land_comm_size, land_ag_size,
        land_comm_um, land_ag_um, ofp_asset_shed_um,
        {_area('land_comm_size', 'land_comm_um', factors)} AS land_comm_size_converted,
        {_area('land_ag_size', 'land_ag_um', factors)} AS land_ag_size_converted,
        CASE WHEN coalesce(shed_num_count::INT, 0) <= 0 THEN 0.0
             WHEN shed_num_count::INT > 5 THEN NULL
             ELSE list_reduce(list_prepend(0.0::DOUBLE, list_slice({sheds}, 1, shed_num_count::INT)),
                              lambda x, y: x + y) END AS shed_size_total
    FROM con
),
b AS (SELECT *, {_area('shed_size_total', 'ofp_asset_shed_um', factors)} AS ofp_asset_shed_size_converted FROM a)
SELECT '{form}' AS form, submission_key, land_comm_size_converted, land_ag_size_converted, shed_size_total,
    ofp_asset_shed_size_converted,
    {text('land_comm_size_converted', 'land_comm_know', 'land_comm_size', 'land_comm_um')} AS total_land_comm,
    {text('land_ag_size_converted', 'land_ag_know', 'land_ag_size', 'land_ag_um')} AS total_land_ag,
    {text('ofp_asset_shed_size_converted', 'ofp_asset_shed_size_know', 'shed_size_total', 'ofp_asset_shed_um')}
        AS total_warehouses
FROM b)"""


LAND_AND_SHED_AREAS_SQL = (
    _land("farmer", {1: 0.093, 2: 1.0, 3: 10000.0, 4: 4047.0})
    + "\nUNION ALL\n"
    + _land("retailer", {1: 0.0929, 2: 1.0, 3: 10000.0, 4: 4046.86, 5: 0.8361, 97: None})
)


def _cohort_trend(form: str, m: str, near: str, mid: str, far: str) -> str:
    n, md, f = (f"nullif({c}, 0)" for c in (near, mid, far))
    return f"""SELECT * FROM ({_current(form + '_submissions')},
t AS (
    SELECT submission_key, project, phase_pl,
        {_rnd(f'({n} - {md}) / {md}', 3)} AS mid_near,
        {_rnd(f'({md} - {f}) / {f}', 3)} AS far_mid,
        {_rnd(f'({n} - {f}) / {f}', 3)} AS far_near
    FROM con
),
c AS (
    SELECT *,
        coalesce(sum(round_even(far_near * 1000.0, 0)::HUGEINT) OVER w, 0)::DOUBLE / 1000.0 AS s_far_near,
        coalesce(sum(round_even(far_mid * 1000.0, 0)::HUGEINT) OVER w, 0)::DOUBLE / 1000.0 AS s_far_mid
    FROM t WINDOW w AS (PARTITION BY project, phase_pl)
),
d AS (SELECT *, {_rnd('(s_far_near + s_far_mid + mid_near) / 3.0', 3)} AS total_trend_avg FROM c)
SELECT '{form}' AS form, submission_key, '{m}' AS measure, total_trend_avg,
    CASE WHEN total_trend_avg > 0 THEN 'Increase' WHEN total_trend_avg = 0 THEN 'No Change'
         WHEN total_trend_avg < 0 THEN 'Decrease' ELSE 'Insufficient sales financial data' END AS total_trend_desc
FROM d)"""


COHORT_TREND_TOTALS_SQL = (
    _cohort_trend("farmer", "sales", "ofp_valuenearestyear", "ofp_valuemiddleyear", "ofp_valuefurthestyear")
    + "\nUNION ALL\n"
    + _cohort_trend("retailer", "profit", "ofp_profit_nearestyear", "ofp_profitmiddleyear", "ofp_profitfurthestyear")
)

FARMER_METRIC_BENCHMARKS_SQL = _current("farmer_submissions") + f""",
m AS (
    SELECT project, phase_pl,
        {_rnd('nullif(ofp_valuenearestyear, 0) / nullif(cms_network, 0)', 1)} AS sph,
        {_rnd('coalesce(ofp_cash_amnt, 0) / nullif(ofp_monthlyexp, 0)', 1)} AS mcr,
        {_rnd('cms_loyalp / nullif(cms_network, 0) * 100', 1)} AS li,
        {_rnd('cms_loyals / nullif(cms_network, 0) * 100', 1)} AS lp
    FROM con
)
SELECT project, phase_pl,
    coalesce({_mean10('sph')}, 0) AS sales_per_nfarmer_avg,
    coalesce({_q10('sph', 0.75, 1)}, 0) AS sales_per_nfarmer_topq,
    {_rnd(_mean10('mcr'), 1)} AS monthscashreserve_avg,
    {_q10('mcr', 0.75, 0)} AS monthscashreserve_topq,
    {_mean10('li')} AS total_rtloyal_network_inputs_avg,
    {_q10('li', 0.75, 1)} AS total_rtloyal_network_inputs_topq,
    {_mean10('lp')} AS total_rtloyal_network_product_avg,
    {_q10('lp', 0.75, 1)} AS total_rtloyal_network_product_topq
FROM m GROUP BY project, phase_pl"""

RETAILER_METRIC_BENCHMARKS_SQL = _current("retailer_submissions") + f""",
m AS (
    SELECT project, phase_pl,
        {_rnd('nullif(ofp_valuenearestyear, 0) / nullif(cs_customer, 0)', 1)} AS spc,
        {_rnd('coalesce(ofp_cash_amnt, 0) / nullif(ofp_monthlyexp, 0)', 1)} AS mcr,
        {_rnd('cs_loyal / nullif(cs_customer, 0)', 1)} AS lc
    FROM con
)
SELECT project, phase_pl,
    coalesce({_rnd(_mean10('spc'), 1)}, 0) AS sale_per_customer_avg,
    coalesce({_q10('spc', 0.75, 0)}, 0) AS sale_per_customer_topq,
    coalesce({_rnd(_mean10('mcr'), 1)}, 0) AS monthscashreserve_avg,
    coalesce({_q10('mcr', 0.75, 0)}, 0) AS monthscashreserve_topq,
    {_mean10('lc')} AS loyal_customer_avg,
    {_q10('lc', 0.75, 1)} AS loyal_customer_topq
FROM m GROUP BY project, phase_pl"""

SCORE_SUMMARY_SQL = FARMER_SCORES_CTE + """,
l AS (
    SELECT project, phase_pl, score, v FROM fs
    UNPIVOT INCLUDE NULLS (v FOR score IN (cms_categ_scw, pts_categ_scw, pp_categ_scw, rm_categ_scw, ofp_categ_scw,
                                           total_sc_final))
)
SELECT project, phase_pl, score, count(v) AS n,
    sum(round_even(v * 10.0, 0)::HUGEINT)::DOUBLE / nullif(count(v) * 10.0, 0) AS mean,
    CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
    quantile_cont(round_even(v * 10.0, 0), 0.25) / 10.0 AS p25,
    quantile_cont(round_even(v * 10.0, 0), 0.5) / 10.0 AS p50,
    quantile_cont(round_even(v * 10.0, 0), 0.75) / 10.0 AS p75, max(v) AS max
FROM l GROUP BY project, phase_pl, score"""

RETAILER_SCORE_VS_COHORT_SQL = RETAILER_SCORES_CTE + f""",
st AS (
    SELECT project, phase_pl, {_rnd(_mean10('total_sc'), 0)} AS total_sc_avg,
        {_q10('total_sc_final', 0.75, 1)} AS total_sc_final_topq
    FROM rs GROUP BY project, phase_pl
)
SELECT s.submission_key, s.project, s.phase_pl, s.total_sc_final,
    CASE WHEN s.total_sc_final <= 33 THEN 'Red' WHEN s.total_sc_final <= 66 THEN 'Yellow' ELSE 'Green' END
        AS total_sc_categ,
    st.total_sc_avg, st.total_sc_final_topq
FROM rs s JOIN st USING (project, phase_pl)"""

RETAILER_TRAFFIC_LIGHT_COUNTS_SQL = RETAILER_SCORES_CTE + """,
col AS (
    SELECT project, phase_pl,
        CASE WHEN total_sc_final <= 33 THEN 'Red' WHEN total_sc_final <= 66 THEN 'Yellow' ELSE 'Green' END
            AS total_sc_categ
    FROM rs
)
SELECT project, phase_pl, total_sc_categ, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY project, phase_pl) AS share
FROM col GROUP BY project, phase_pl, total_sc_categ"""


def _review(form: str, id_col: str, kind: str) -> str:
    who = f"enumerator, {id_col}, consent, primary_resp_name_final, businessname_final"
    cur = _current(form + "_submissions")
    if kind == "open_notes":
        return cur + f"\nSELECT submission_key, project, phase_pl, {who}, open_notes FROM cur"
    if kind == "consent":
        return cur + f"\nSELECT submission_key, project, phase_pl, {who} FROM cur"
    if kind == "respondents":
        return cur + (f"\nSELECT submission_key, project, phase_pl, {id_col}, primary_resp_name_final, "
                      "businessname_final, rate_resp_ee, rate_resp_o, rate_resp_p, rate_resp_oh, rate_resp_a, "
                      "rate_resp_k, enum_info, enum_respanswer, enum_rightresp FROM cur")

    def hms(x):
        return (f"CASE WHEN {x} IS NULL THEN NULL ELSE "
                f"lpad((floor({x} / 3600)::BIGINT % 24)::VARCHAR, 2, '0') || ':' || "
                f"lpad((floor({x} / 60)::BIGINT % 60)::VARCHAR, 2, '0') || ':' || "
                f"lpad((floor({x})::BIGINT % 60)::VARCHAR, 2, '0') END")

    mean = "sum(round_even(duration * 1000000.0, 0)::HUGEINT)::DOUBLE / nullif(count(duration) * 1000000.0, 0)"
    return cur + f""",
c AS (SELECT project, phase_pl, {mean} AS a FROM cur GROUP BY project, phase_pl),
e AS (SELECT project, phase_pl, enumerator, {mean} AS a FROM cur WHERE enumerator IS NOT NULL
      GROUP BY project, phase_pl, enumerator)
SELECT r.submission_key, r.project, r.phase_pl, r.enumerator, r.{id_col}, r.consent, r.primary_resp_name_final,
    r.businessname_final, r.duration, {hms('c.a')} AS duration_survey_avg, {hms('e.a')} AS duration_enum_avg
FROM cur r JOIN c USING (project, phase_pl)
LEFT JOIN e ON e.project = r.project AND e.phase_pl = r.phase_pl AND e.enumerator = r.enumerator"""

REVIEW_TIMING_SQL = _current("farmer_submissions") + """,
t AS (
    SELECT *,
        date_diff('day', CAST(try_strptime(endtime, '%b %-d, %Y %-I:%M:%S %p') AS DATE),
                  CAST(try_strptime(submission_date, '%b %-d, %Y %-I:%M:%S %p') AS DATE)) AS lag
    FROM cur
)
SELECT submission_key, project, phase_pl, enumerator, mfid_key, duration,
    CAST(lag AS INTEGER) AS submission_lag_days, coalesce(lag >= 7, false) AS late_submission,
    coalesce(duration >= 86400, false) AS over_a_day
FROM t WHERE lag >= 7 OR duration >= 86400"""

RETAILER_SCORE_SUMMARY_SQL = RETAILER_SCORES_CTE + """,
l AS (
    SELECT project, phase_pl, score, v FROM rs
    UNPIVOT INCLUDE NULLS (v FOR score IN (cs_categ_scw, pts_categ_scw, pp_categ_scw, rmee_categ_scw, ofp_categ_scw,
                                           total_sc_final))
)
SELECT project, phase_pl, score, count(v) AS n,
    sum(round_even(v * 10.0, 0)::HUGEINT)::DOUBLE / nullif(count(v) * 10.0, 0) AS mean,
    CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
    quantile_cont(round_even(v * 10.0, 0), 0.25) / 10.0 AS p25,
    quantile_cont(round_even(v * 10.0, 0), 0.5) / 10.0 AS p50,
    quantile_cont(round_even(v * 10.0, 0), 0.75) / 10.0 AS p75, max(v) AS max
FROM l GROUP BY project, phase_pl, score"""

FARMER_CLIENT_TRUCK_LABELS_SQL = _current("farmer_submissions") + """
SELECT submission_key, client_pl, phase_pl,
    coalesce(round_even(trucksize_97, 0)::BIGINT::VARCHAR, 'N/A') AS trucksize_97_label,
    coalesce(round_even(trucksize_s, 0)::BIGINT::VARCHAR, 'N/A') AS trucksize_s_label,
    coalesce(round_even(trucksize_m, 0)::BIGINT::VARCHAR, 'N/A') AS trucksize_m_label,
    coalesce(round_even(trucksize_l, 0)::BIGINT::VARCHAR, 'N/A') AS trucksize_l_label,
    coalesce(round_even(trucksize_vl, 0)::BIGINT::VARCHAR, 'N/A') AS trucksize_vl_label,
    CASE WHEN bool_or(coalesce(ofp_asset_truck = 1, false)) OVER (PARTITION BY client_pl, phase_pl)
         THEN 'Yes' ELSE 'No' END AS total_truck_label
FROM con"""

# Every version is scored under a key that also holds its export time and consent. For each run date the
# latest version known by then is looked up, one date at a time.
def _history(form: str, answers: str, scores: str) -> str:
    key = "submission_key || '|' || epoch_us(exported_at) || '|' || coalesce(consent, 1)::INT"
    return f"""
SELECT * FROM (
    WITH con AS (SELECT * REPLACE ({_NAN_FIX}, {key} AS submission_key) FROM {form}_submissions),{answers},
    v AS (
        SELECT DISTINCT split_part(submission_key, '|', 1) AS k, split_part(submission_key, '|', 2)::BIGINT AS t,
            make_timestamp(t + 25200000000)::DATE AS run_date, split_part(submission_key, '|', 3) AS consent,
            project, phase_pl, total_sc_final
        FROM {scores}
    ),
    known AS (
        SELECT d.run_date AS day, v.* FROM (SELECT DISTINCT run_date FROM v) d JOIN v ON v.run_date <= d.run_date
        QUALIFY row_number() OVER (PARTITION BY day, k ORDER BY t DESC) = 1
    )
    SELECT '{form}' AS form, day AS run_date, project, phase_pl, count(*) AS n_respondents,
        sum(round_even(total_sc_final * 10, 0)::BIGINT)::BIGINT / (10 * count(*)) AS total_sc_final_avg
    FROM known WHERE consent <> '0' GROUP BY ALL
)"""


SCORE_HISTORY_SQL = (_history("farmer", _FARMER_ANSWERS, "fs") + "\nUNION ALL\n"
                     + _history("retailer", _RETAILER_ANSWERS, "rs"))

OVERLAPPING_INTERVIEWS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT * FROM (
    {_current(form + "_submissions")},
    t AS (
        SELECT submission_key, project, phase_pl, enumerator,
            try_strptime(starttime, '%b %-d, %Y %-I:%M:%S %p') AS start_at,
            try_strptime(endtime, '%b %-d, %Y %-I:%M:%S %p') AS end_at
        FROM cur
    ),
    ok AS (SELECT * FROM t WHERE end_at > start_at AND enumerator IS NOT NULL)
    SELECT '{form}' AS form, a.*, count(*) AS n_overlaps
    FROM ok a JOIN ok b ON a.project = b.project AND a.phase_pl = b.phase_pl AND a.enumerator = b.enumerator
        AND a.submission_key <> b.submission_key AND a.start_at < b.end_at AND b.start_at < a.end_at
    GROUP BY ALL
)""" for form in ("farmer", "retailer"))

COHORT_SPELLINGS_SQL = """
WITH r AS (
    SELECT DISTINCT ON (submission_key) submission_key, 1 AS f, project, phase_pl FROM farmer_submissions
    ORDER BY submission_key, exported_at DESC
),
s AS (
    SELECT DISTINCT ON (submission_key) submission_key, 0 AS f, project, phase_pl FROM retailer_submissions
    ORDER BY submission_key, exported_at DESC
),
c AS (
    SELECT project, phase_pl, sum(f)::BIGINT AS n_farmer, sum(1 - f)::BIGINT AS n_retailer, count(*) AS n,
        lower(trim(regexp_replace(project, '\\s+', ' ', 'g'))) AS p,
        lower(trim(regexp_replace(phase_pl, '\\s+', ' ', 'g'))) AS h
    FROM (FROM r UNION ALL FROM s) GROUP BY project, phase_pl
)
SELECT project, phase_pl, n_farmer, n_retailer,
    first_value(project) OVER w AS main_project, first_value(phase_pl) OVER w AS main_phase_pl
FROM c
WINDOW w AS (PARTITION BY p, h ORDER BY n DESC, project, phase_pl)
QUALIFY count(*) OVER (PARTITION BY p, h) > 1"""

REFERENCE_SQL = {
    "overlapping_interviews": OVERLAPPING_INTERVIEWS_SQL,
    "cohort_spellings": COHORT_SPELLINGS_SQL,
    "farmer_answer_scores": FARMER_ANSWER_SCORES_SQL,
    "farmer_category_scores": FARMER_CATEGORY_SCORES_SQL,
    "farmer_conditionality": FARMER_CONDITIONALITY_SQL,
    "farmer_cohort_score_stats": FARMER_COHORT_SCORE_STATS_SQL,
    "farmer_client_score_stats": FARMER_CLIENT_SCORE_STATS_SQL,
    "farmer_score_vs_cohort": FARMER_SCORE_VS_COHORT_SQL,
    "cohort_traffic_light_counts": COHORT_TRAFFIC_LIGHT_COUNTS_SQL,
    "respondent_phase_progress": RESPONDENT_PHASE_PROGRESS_SQL,
    "consenting_submissions": CONSENTING_SUBMISSIONS_SQL,
    "cohort_mean_duration": COHORT_MEAN_DURATION_SQL,
    "enumerator_mean_duration": ENUMERATOR_MEAN_DURATION_SQL,
    "farmer_financial_trends": FARMER_FINANCIAL_TRENDS_SQL,
    "retailer_financial_trends": RETAILER_FINANCIAL_TRENDS_SQL,
    "farmer_loyalty_ratios": FARMER_LOYALTY_RATIOS_SQL,
    "retailer_loyalty_ratios": RETAILER_LOYALTY_RATIOS_SQL,
    "cash_reserve_and_bank_years": CASH_RESERVE_AND_BANK_YEARS_SQL,
    "retailer_skip_logic": RETAILER_SKIP_LOGIC_SQL,
    "read_codebook": READ_CODEBOOK_SQL,
    "codebook_conflicts": CODEBOOK_CONFLICTS_SQL,
    "classify_codebook": CLASSIFY_CODEBOOK_SQL,
    "sales_over_cohort_heads": SALES_OVER_COHORT_HEADS_SQL,
    "cohort_truck_presence": COHORT_TRUCK_PRESENCE_SQL,
    "farmer_headcount_flags": FARMER_HEADCOUNT_FLAGS_SQL,
    "retailer_headcount_flags": RETAILER_HEADCOUNT_FLAGS_SQL,
    "retailer_answer_scores": RETAILER_ANSWER_SCORES_SQL,
    "retailer_category_scores": RETAILER_CATEGORY_SCORES_SQL,
    "retailer_conditionality": RETAILER_CONDITIONALITY_SQL,
    "retailer_cohort_score_stats": RETAILER_COHORT_SCORE_STATS_SQL,
    "retailer_phase_progress": RETAILER_PHASE_PROGRESS_SQL,
    "project_form_score_overview": PROJECT_FORM_SCORE_OVERVIEW_SQL,
    "score_bands": SCORE_BANDS_SQL,
    "yes_no_labels": YES_NO_LABELS_SQL,
    "decode_labels": DECODE_LABELS_SQL,
    "farmer_weighted_scores": FARMER_WEIGHTED_SCORES_SQL,
    "farmer_final_scores": FARMER_FINAL_SCORES_SQL,
    "retailer_final_scores": RETAILER_FINAL_SCORES_SQL,
    "truck_labels": TRUCK_LABELS_SQL,
    "land_and_shed_areas": LAND_AND_SHED_AREAS_SQL,
    "cohort_trend_totals": COHORT_TREND_TOTALS_SQL,
    "farmer_metric_benchmarks": FARMER_METRIC_BENCHMARKS_SQL,
    "retailer_metric_benchmarks": RETAILER_METRIC_BENCHMARKS_SQL,
    "score_summary": SCORE_SUMMARY_SQL,
    "retailer_score_vs_cohort": RETAILER_SCORE_VS_COHORT_SQL,
    "retailer_traffic_light_counts": RETAILER_TRAFFIC_LIGHT_COUNTS_SQL,
    "retailer_score_summary": RETAILER_SCORE_SUMMARY_SQL,
    "farmer_client_truck_labels": FARMER_CLIENT_TRUCK_LABELS_SQL,
    "retailer_cohort_mean_duration": COHORT_MEAN_DURATION_SQL.replace("farmer_submissions", "retailer_submissions"),
    "retailer_enumerator_mean_duration": ENUMERATOR_MEAN_DURATION_SQL.replace(
        "farmer_submissions", "retailer_submissions"),
}
