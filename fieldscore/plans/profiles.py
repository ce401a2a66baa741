"""The two survey forms, declared as data.

A profile bundles everything that differs between the farmer form, the same
form grouped by client, and the retailer form: the scorecard, the respondent
id, cohort keys, column lists for the cleaning steps, metric names and the
wording of report texts. Operators only ever see column names passed in from
here.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from fieldscore.operators.scoring import (
    Binary,
    Category,
    Checklist,
    FirstMatch,
    Gate,
    Lookup,
    NetworkLoyalty,
    Presence,
    Question,
    Ratio,
    Scorecard,
    SkipRule,
)

# Gates shared by both forms: bookkeeping and official registration.
GATES = (
    Gate("cc_bk", "pts_bk", "does not do bookkeeping"),
    Gate("cc_reg", "ee_reg", "not officially registred"),
)

# Points of how the books are kept: 1 by hand, 2 with software, 3 in a spreadsheet.
BK_HOW_POINTS = ((1, 25), (2, 100), (3, 50))
# Points of how often ledgers are updated: 1 daily, 2 weekly, 3 monthly.
LEDGER_UPDATE_POINTS = ((1, 100), (2, 75), (3, 25))
# Financial statements kept: cash flow, profit and loss, balance sheet.
FS_BOXES = (("pts_fs_cash", 25), ("pts_fs_pl", 50), ("pts_fs_bs", 25))
# Digital tools in use, and their points.
APP_BOXES = (
    ("app_acct", 5),
    ("app_tracing", 5),
    ("app_inv", 20),
    ("app_cpayment", 5),
    ("app_fpayment", 20),
    ("app_gps", 5),
    ("app_onlineaccess", 10),
    ("app_ict_s", 15),
    ("app_ict_c", 15),
    ("app97", 0),
)
APP_NAMES = tuple(c for c, _ in APP_BOXES)


def _binary(stem: str, weight: float, source: str | None = None, **kw) -> Question:
    return Question(stem, Binary(source or stem), weight, **kw)


# ---------------------------------------------------------------- farmer
FARMER_RECORD_BOXES = (
    ("pts_records_reg", 5),
    ("pts_records_support", 0),
    ("pts_records_tax", 15),
    ("pts_records_bank", 5),
    ("pts_records_contract_supplier", 10),
    ("pts_records_network_reg", 17.5),
    ("pts_records_contract_buyer", 10),
    ("pts_records_prod_license", 0),
    ("pts_records_sale_invoice", 12.5),
    ("pts_records_purch_invoice", 12.5),
    ("pts_records_bills", 12.5),
)
FARMER_LEDGER_BOXES = (
    ("pts_ledger_cash", 20),
    ("pts_ledger_sales", 15),
    ("pts_ledger_expense", 15),
    ("pts_ledger_asset", 10),
    ("pts_ledger_inv", 10),
    ("pts_ledger_bus_ledger", 15),
    ("pts_ledger_credit_ledger", 15),
)
FARMER_RISK_BOXES = (
    ("rm_locked", 10),
    ("rm_security", 5),
    ("rm_safe", 5),
    ("rm_budget", 10),
    ("rm_inventory", 17.5),
    ("rm_cash", 17.5),
    ("rm_reserves", 15),
    ("rm_succession", 20),
    ("rm_writtencash", 0),
    ("rm_writteninvent", 0),
    ("rm_v_insurance", 0),
    ("rm_h_insurance", 0),
    ("rm_p_insurance", 0),
    ("rm_l_insurance", 0),
    ("rm_storage", 0),
    ("rm_97_insurance", 0),
    ("rm_none", 0),
)
FARMER_INCOME_BOXES = (
    ("ofp_income_margins_prod", 25),
    ("ofp_income_margins_inputs", 25),
    ("ofp_income_salary", 20),
    ("ofp_income_trainingfees", 15),
    ("ofp_income_govt", 15),
    ("ofp_income_97", 0),
)
# Inventory counting frequency: 1 daily, 2 weekly, 3 monthly, 4 quarterly.
FARMER_INVENTORY_POINTS = ((1, 25), (2, 100), (3, 50), (4, 25))
# Current financing sources, first match wins: 2 bank, 3 supplier, 5 microfinance, 6 buyer.
FARMER_FINANCE_POINTS = (("2", 100), ("3", 80), ("5", 70), ("6", 70))

FARMER_CARD = Scorecard(
    categories=(
        Category(
            "cms_categ_scw",
            "cms_categ",
            (
                Question("cms_loyal_network", NetworkLoyalty(), 0.75, score_col="cms_loyal_network"),
                _binary("cms_offer_credit", 0.25),
            ),
        ),
        Category(
            "pts_categ_scw",
            "pts_categ",
            (
                Question("pts_records", Checklist(FARMER_RECORD_BOXES), 0.20),
                _binary("pts_bk", 0.20),
                Question("pts_bk_how", Lookup("pts_bk_how", BK_HOW_POINTS), 0.025),
                Question("pts_ledger", Checklist(FARMER_LEDGER_BOXES), 0.30),
                Question("pts_fs", Checklist(FS_BOXES), 0.125),
                Question("pts_tdiapps", Checklist(APP_BOXES + (("app_none", 0),)), 0.15),
            ),
        ),
        Category(
            "pp_categ_scw",
            "pp_categ",
            tuple(_binary(s, 0.25) for s in ("pp_goals", "pp_ap", "pp_written", "pp_ap_budget")),
        ),
        Category(
            "rm_categ_scw",
            "rm_categ",
            (
                Question("rm_ledger_update", Lookup("pts_ledger_update", LEDGER_UPDATE_POINTS), 0.20),
                Question("rm", Checklist(FARMER_RISK_BOXES), 0.30),
                _binary("rm_reg", 0.15, "ee_reg"),
                _binary("rm_training", 0.025, "ee_training"),
                _binary("rm_group", 0.025, "ee_group", weighted_col="rm_groups_scw"),
                _binary("rm_otherbusiness", 0.10, "ee_otherbusiness"),
                Question("rm_inventory", Lookup("pts_inventory", FARMER_INVENTORY_POINTS), 0.20),
            ),
        ),
        Category(
            "ofp_categ_scw",
            "ofp_categ",
            (
                _binary("ofp_acct", 0.20),
                _binary("ofp_borrowed", 0.20),
                Question("ofp_profit_nearestyear", Presence("ofp_profit_nearestyear"), 0.10),
                Question("ofp_current_fin", FirstMatch("ofp_current_fin", FARMER_FINANCE_POINTS), 0.20),
                _binary("ofp_bankacct", 0.10),
                Question("ofp_income", Checklist(FARMER_INCOME_BOXES), 0.20),
            ),
        ),
    ),
    gates=GATES,
    # Boxes a respondent leaves blank when none applies. Records, statements,
    # income, app_none and rm_none are deliberately left out: one blank there
    # makes the whole question score 0.
    zero_fill=tuple(c for c, _ in FARMER_LEDGER_BOXES)
    + APP_NAMES
    + tuple(c for c, _ in FARMER_RISK_BOXES if c != "rm_none"),
)

# ---------------------------------------------------------------- retailer
RETAILER_RECORD_BOXES = (
    ("pts_records_reg", 10),
    ("pts_records_tax", 12.5),
    ("pts_records_bank", 5),
    ("pts_records_contract_supplier", 15),
    ("pts_records_contract_buyer", 2.5),
    ("pts_records_prod_license", 10),
    ("pts_records_sale_invoice", 15),
    ("pts_records_purch_invoice", 15),
    ("pts_records_bills", 15),
)
RETAILER_LEDGER_BOXES = (
    ("pts_ledger_cash", 20),
    ("pts_ledger_sales", 15),
    ("pts_ledger_expense", 15),
    ("pts_ledger_asset", 10),
    ("pts_ledger_inv", 10),
    ("pts_ledger_credit", 15),
    ("pts_ledger_payable", 15),
)
RETAILER_RISK_BOXES = (
    ("rm_locked", 5),
    ("rm_security", 5),
    ("rm_safe", 5),
    ("rm_reserves", 15),
    ("rm_succession", 15),
    ("rm_cash", 15),
    ("rm_inventory", 10),
    ("rm_budget", 10),
    ("rm_writtencash", 10),
    ("rm_writteninvent", 10),
    ("rm_v_insurance", 0),
    ("rm_h_insurance", 0),
    ("rm_p_insurance", 0),
    ("rm_l_insurance", 0),
    ("rm_storage", 0),
    ("rm_97_insurance", 0),
)
RETAILER_INCOME_BOXES = (
    ("ofp_income_margins_prod", 5),
    ("ofp_income_margins_inputs", 55),
    ("ofp_income_salary", 25),
    ("ofp_income_custom_fees", 5),
    ("ofp_income_interest", 10),
    ("ofp_income_97", 0),
)
# Inventory counting frequency: 1 daily, 2 weekly, 3 monthly, 4 quarterly.
RETAILER_INVENTORY_POINTS = ((1, 25), (2, 100), (3, 100), (4, 50))
# Current financing sources, first match wins: 2 bank, 5 microfinance, 3 supplier, 6 buyer.
RETAILER_FINANCE_POINTS = (("2", 100), ("5", 90), ("3", 80), ("6", 70))

RETAILER_CARD = Scorecard(
    categories=(
        Category(
            "cs_categ_scw",
            "cs_categ",
            (
                Question("cs_loyal_customer", Ratio("cs_loyal", "cs_customer"), 0.60, score_col="cs_loyal_customer"),
                _binary("cs_offer_credit", 0.40),
            ),
        ),
        Category(
            "pts_categ_scw",
            "pts_categ",
            (
                Question("pts_records", Checklist(RETAILER_RECORD_BOXES), 0.15),
                _binary("pts_bk", 0.10),
                Question("pts_bk_how", Lookup("pts_bk_how", BK_HOW_POINTS), 0.05),
                Question("pts_ledger", Checklist(RETAILER_LEDGER_BOXES), 0.30),
                _binary("pts_fs_audit", 0.10),
                Question("pts_fs", Checklist(FS_BOXES), 0.15),
                Question("pts_tdiapps", Checklist(APP_BOXES), 0.15),
            ),
        ),
        Category(
            "pp_categ_scw",
            "pp_categ",
            tuple(_binary(s, 0.25) for s in ("pp_goals", "pp_ap", "pp_written", "pp_ap_budget")),
        ),
        Category(
            "rmee_categ_scw",
            "rm_categ",
            (
                Question("rmee_ledger_update", Lookup("pts_ledger_update", LEDGER_UPDATE_POINTS), 0.20),
                Question("rmee", Checklist(RETAILER_RISK_BOXES), 0.35),
                _binary("rmee_reg", 0.10, "ee_reg"),
                _binary("rmee_training", 0.05, "ee_training"),
                _binary("rmee_group", 0.05, "ee_group", weighted_col="rmee_groups_scw"),
                _binary("rmee_otherbusiness", 0.05, "ee_otherbusiness"),
                Question("rmee_inventory", Lookup("pts_inventory", RETAILER_INVENTORY_POINTS), 0.20),
            ),
        ),
        Category(
            "ofp_categ_scw",
            "ofp_categ",
            (
                _binary("ofp_acct", 0.15),
                _binary("ofp_borrowed", 0.25),
                Question("ofp_profit_nearestyear", Presence("ofp_profit_nearestyear"), 0.15),
                Question("ofp_current_fin", FirstMatch("ofp_current_fin", RETAILER_FINANCE_POINTS), 0.15),
                _binary("ofp_bankacct", 0.15),
                Question("ofp_income", Checklist(RETAILER_INCOME_BOXES), 0.15),
            ),
        ),
    ),
    gates=GATES,
    zero_fill=tuple(c for c, _ in RETAILER_LEDGER_BOXES) + APP_NAMES + tuple(c for c, _ in RETAILER_RISK_BOXES),
    # No business goals means the action plan and written plan questions were skipped.
    # The budget question is deliberately not gated.
    skip_rules=(SkipRule("pp_goals", ("pp_ap", "pp_written")),),
)


# ---------------------------------------------------------------- profiles
@dataclass(frozen=True)
class Measure:
    """One three-year money series: nearest, middle and furthest year."""

    name: str
    near: str
    mid: str
    far: str
    per_head: str

    @property
    def years(self) -> tuple[str, str, str]:
        return (self.near, self.mid, self.far)

    @property
    def refused(self) -> str:
        return f"{self.near}_refused"


@dataclass(frozen=True)
class Profile:
    form: str
    card: Scorecard
    id_col: str
    cohort: tuple[str, ...]
    heads: str  # head count: network farmers or customers
    staff_prefix: str
    measures: tuple[Measure, ...]
    trend_fallback: str  # per-respondent trend label when no trend exists ('{m}' is the measure)
    cohort_trend_measure: str  # measure summed over the cohort
    area_factors: tuple[tuple[float, float | None], ...]
    title_case_cols: tuple[str, ...]
    yes_lists: tuple[str, str]  # names of the yes/no and yes/no/don't-know choice lists
    dont_know_text: dict[str, str] = field(default_factory=dict)
    decode_exempt_fill: tuple[str, ...] = ()
    not_applicable_fill: tuple[str, ...] = ()
    text_fill_exempt: tuple[str, ...] = ()
    decode_skip: tuple[str, ...] = ()
    integer_truck_labels: bool = False
    cohort_truck_label: str | None = None
    sales_per_head_avg_digits: int | None = None
    sales_per_head_topq_digits: int = 1
    loyalty_benchmarks: tuple[tuple[str, str], ...] = ()  # (source ratio, output stem)
    reserve_zero_when_empty: bool = False
    metadata: tuple[str, ...] = ()


TITLE_CASE_COLS = (
    "project",
    "enumerator",
    "resp_sex_pl",
    "assessor_pl",
    "phase_pl",
    "primary_resp_name_final",
    "businessname_final",
    "admin1_final",
    "admin2_final",
    "admin3_final",
    "admin4_final",
)

TRUCK_SIZES = ("97", "s", "m", "l", "vl")

# Metadata every export of a form must carry: identity, timing, location,
# interviewer, cohort keys, preloaded respondent details, notes and ratings. A report refuses
# an export that lacks any of them.
COMMON_METADATA = (
    "submission_date", "starttime", "endtime", "deviceid", "subscriberid", "simid", "devicephonenum",
    "location_latitude", "location_longitude", "location_altitude", "location_accuracy", "duration",
    "duration_min", "project", "enumerator", "consent", "resp_name_pl", "resp_sex_pl", "resp_mobilenum_pl",
    "resp_mobilenum_2_pl", "resp_label_pl", "businessname_pl", "countrycurrency_pl", "country_pl",
    "admin1_pl", "admin1_label_pl", "admin2_pl", "admin2_label_pl", "admin3_pl", "admin3_label_pl",
    "admin4_pl", "admin4_label_pl", "assessor_pl", "assessor_email_pl", "assessor_mobilenum_pl",
    "sponsorproject_pl", "projectdescription_pl", "client_pl", "phase_pl", "a2f_pl", "currentyear",
    "primary_resp_listed", "primary_resp_confirm", "primary_resp_correct1", "primary_resp_correct2",
    "primary_resp_name_final", "businessname_final", "admin1_text", "admin2_text", "admin3_text", "admin4_text",
    "admin1_final", "admin2_final", "admin3_final", "admin4_final", "pub_to_users", "instance_id",
    "instance_name", "formdef_version", "submission_key", "open_notes", "rate_resp_ee", "rate_resp_o", "rate_resp_p",
    "rate_resp_oh", "rate_resp_a", "rate_resp_k", "enum_info", "enum_respanswer", "enum_rightresp",
)
FARMER_METADATA = COMMON_METADATA + (
    "mfid_key", "gender", "literacy", "literacy_primaryyears", "primary_resp_phone", "businessname",
)
RETAILER_METADATA = COMMON_METADATA + (
    "rtid_key", "resp_position_pl", "proprietor_name_pl", "proprietor_sex_pl", "proprietor_mobilenum_pl",
    "primary_resp_gender_final", "primary_resp_position_final", "primary_resp_phone_final",
    "usd_exchange_rate_pl", "primary_resp_literacy", "primary_resp_literacy_primaryyears", "businessyears",
    "businessyears_location",
)


def _measures(sales_per_head: str) -> tuple[Measure, ...]:
    return (
        Measure("sales", "ofp_valuenearestyear", "ofp_valuemiddleyear", "ofp_valuefurthestyear", sales_per_head),
        Measure(
            "profit", "ofp_profit_nearestyear", "ofp_profitmiddleyear", "ofp_profitfurthestyear", "profit_per_nfarmer"
        ),
        Measure("loss", "ofp_loss_nearestyear", "ofp_loss_middleyear", "ofp_loss_furthestyear", "loss_per_nfarmer"),
    )


FARMER = Profile(
    form="farmer",
    card=FARMER_CARD,
    id_col="mfid_key",
    cohort=("project", "phase_pl"),
    heads="cms_network",
    staff_prefix="cms",
    measures=_measures("sales_per_nfarmer"),
    trend_fallback="Insufficient {m} financial data",
    cohort_trend_measure="sales",
    # Square metres per land unit: 1 square feet, 2 square metre, 3 hectare, 4 acre.
    area_factors=((1, 0.093), (2, 1.0), (3, 10000.0), (4, 4047.0)),
    title_case_cols=TITLE_CASE_COLS + ("cms_credit97",),
    yes_lists=("yesno_label", "yesno99_label"),
    decode_exempt_fill=(
        "land_comm_um",
        "land_ag_um",
        "ofp_profit_loss_nearestyear",
        "ofp_profit_loss_middleyear",
        "ofp_profit_loss_furthestyear",
    ),
    not_applicable_fill=(
        "ofp_borrowed_issues",
        "pts_fs_audit",
        "cms_credit_1",
        "cms_credit_2",
        "cms_credit_97",
        "cms_inputcredit_1",
        "cms_inputcredit_2",
    ),
    text_fill_exempt=(
        "businessname_final",
        "cms_credit97",
        "pts_ledger_update_label",
        "pts_bk_how_label",
        "pts_inventory_label",
        "pts_fs_prep_label",
    ),
    sales_per_head_avg_digits=None,
    sales_per_head_topq_digits=1,
    loyalty_benchmarks=(
        ("total_rtloyal_network_inputs", "total_rtloyal_network_inputs"),
        ("total_rtloyal_network_product", "total_rtloyal_network_product"),
    ),
    metadata=FARMER_METADATA,
)

# The staging job: the farmer form grouped by client, with whole-number truck
# labels and a cohort-level truck label; the lender code is not decoded.
FARMER_BY_CLIENT = replace(
    FARMER,
    cohort=("client_pl", "phase_pl"),
    integer_truck_labels=True,
    cohort_truck_label="total_truck_label",
    decode_skip=("ofp_borrowed_lender",),
)

RETAILER = Profile(
    form="retailer",
    card=RETAILER_CARD,
    id_col="rtid_key",
    cohort=("project", "phase_pl"),
    heads="cs_customer",
    staff_prefix="cs",
    measures=_measures("sale_per_customer"),
    trend_fallback="Insufficient financial data",
    cohort_trend_measure="profit",
    # Square metres per unit: 1 square feet, 2 square metre, 3 hectare, 4 acre,
    # 5 square yard; 97 (other unit) has no factor.
    area_factors=((1, 0.0929), (2, 1.0), (3, 10000.0), (4, 4046.86), (5, 0.8361), (97, None)),
    title_case_cols=TITLE_CASE_COLS,
    yes_lists=("yesno", "yesno99"),
    dont_know_text={"ofp_acct": "Do not know", "ofp_bankacct": "Do not know", "ofp_borrowed": "Do not know"},
    decode_exempt_fill=(
        "land_comm_um",
        "land_ag_um",
        "ofp_profit_loss_nearestyear",
        "ofp_profit_loss_middleyear",
        "ofp_profit_loss_furthestyear",
        "ofp_asset_shed",
        "pts_bk_how",
    ),
    not_applicable_fill=("ofp_borrowed_issues", "pts_fs_audit") + tuple(c for c, _ in RETAILER_RISK_BOXES),
    text_fill_exempt=("pts_ledger_update_label", "pts_inventory_label", "pts_bk_how_label"),
    integer_truck_labels=True,
    cohort_truck_label="total_trucksize_label",
    sales_per_head_avg_digits=1,
    sales_per_head_topq_digits=0,
    loyalty_benchmarks=(("loyal_customer_ratio", "loyal_customer"),),
    reserve_zero_when_empty=True,
    metadata=RETAILER_METADATA,
)

PROFILES = {"farmer": FARMER, "farmer_by_client": FARMER_BY_CLIENT, "retailer": RETAILER}
