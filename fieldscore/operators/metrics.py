"""Per-respondent business metrics: loyalty ratios, money trends, reserves, areas, staff.

Every function adds columns with native expressions; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscore.functions.expr import (
    null_double,
    decimal_text,
    rnd,
    safe_div,
)


def pct(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """rnd(num / den x 100, digits); null for a zero or null divisor."""
    return rnd(safe_div(num, den) * F.lit(100.0), digits)


def network_loyalty_ratios(df: DataFrame, network: str = "cms_network") -> DataFrame:
    """Loyal share of the network for inputs and products, and women's and men's shares of the loyal."""
    out = {}
    for kind, loyal in (("inputs", "cms_loyalp"), ("product", "cms_loyals")):
        out[f"total_rtloyal_network_{kind}"] = pct(loyal, network)
        out[f"female_rtloyal_network_{kind}"] = pct(f"{loyal}_women", loyal)
        out[f"male_rtloyal_network_{kind}"] = pct(f"{loyal}_men", loyal)
    return df.withColumns(out)


def customer_loyalty_ratios(df: DataFrame) -> DataFrame:
    """Loyal customers as a fraction of customers (1 dp), and the women's and men's percentages of the loyal."""
    return df.withColumns(
        {
            "loyal_customer_ratio": rnd(safe_div("cs_loyal", "cs_customer"), 1),
            "loyal_female_customer_ratio": pct("cs_loyal_women", "cs_loyal"),
            "loyal_male_customer_ratio": pct(F.col("cs_loyal") - F.col("cs_loyal_women"), "cs_loyal"),
        }
    )


def zero_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """0 means 'no data' in yearly amounts."""
    return df.withColumns({c: F.expr(f"nullif(`{c}`, 0.0D)") for c in columns})


def financial_trends(df: DataFrame, profile) -> DataFrame:
    """Per-head results, years of data, averages and three-year trends per money measure.

    Zero amounts become null first (they mean no data), in the output too.
    Expressions are written as SQL text, one call per output column.
    """
    from fieldscore.operators.scoring import d, q, ratio_sql, rnd_sql

    measures = profile.measures
    df = zero_to_null(df, [c for m in measures for c in m.years])
    heads = q(profile.heads)
    out: dict[str, Column] = {}
    for m in measures:
        near, mid, far = (q(c) for c in m.years)
        out[m.per_head] = F.expr(rnd_sql(ratio_sql(near, heads), 1))
        present = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in (near, mid, far))
        out[f"{m.name}_data_years"] = F.expr(f"({present})")
        if m.name != "sales":
            total = " + ".join(f"coalesce({c}, 0.0D)" for c in (near, mid, far))
            out[f"{m.name}_avg"] = F.expr(rnd_sql(f"try_divide({total}, nullif(CAST({present} AS DOUBLE), 0.0D))", 1))
        out[f"{m.name}_trend_mid_near"] = F.expr(rnd_sql(ratio_sql(f"({near} - {mid})", mid), 3))
        out[f"{m.name}_trend_far_mid"] = F.expr(rnd_sql(ratio_sql(f"({mid} - {far})", far), 3))
        out[f"{m.name}_trend_far_near"] = F.expr(rnd_sql(ratio_sql(f"({near} - {far})", far), 3))
    df = df.withColumns(out)
    avgs = {}
    for m in measures:
        t = [q(f"{m.name}_trend_{k}") for k in ("far_near", "far_mid", "mid_near")]
        total = " + ".join(f"coalesce({c}, 0.0D)" for c in t)
        n = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in t)
        avgs[f"{m.name}_trend_avg"] = F.expr(rnd_sql(f"try_divide({total}, nullif(CAST(({n}) AS DOUBLE), 0.0D))", 3))
    df = df.withColumns(avgs)
    descs = {}
    for m in measures:
        avg = q(f"{m.name}_trend_avg")
        fallback = profile.trend_fallback.format(m=m.name)
        descs[f"{m.name}_trend_desc"] = F.expr(
            f"CASE WHEN {q(m.refused)} = {d(99)} THEN 'Refused to answer' WHEN {avg} > 0 THEN 'Increase' "
            f"WHEN {avg} = 0 THEN 'No Change' WHEN {avg} < 0 THEN 'Decrease' ELSE '{fallback}' END"
        )
    return df.withColumns(descs)


def cash_reserve_months(cash: str = "ofp_cash_amnt", expense: str = "ofp_monthlyexp") -> Column:
    """Months of expenses covered by cash on hand (missing cash as 0), 1 dp."""
    return rnd(safe_div(F.coalesce(F.col(cash), F.lit(0.0)), expense), 1)


def years_since(c: str, as_of_year: int) -> Column:
    """The calendar year ``as_of_year - c`` (the year an account was opened)."""
    return F.lit(float(as_of_year)) - F.col(c)


def convert_area(size: str, unit: str, factors: Sequence[tuple[float, float | None]]) -> Column:
    """Area in square metres by unit code. A unit without a factor (None) gives null;
    an unlisted or missing unit leaves the size unchanged."""
    u = F.col(unit)
    factor = None
    for code, f in factors:
        val = F.lit(float(f)) if f is not None else null_double()
        factor = F.when(u == F.lit(float(code)), val) if factor is None else factor.when(u == F.lit(float(code)), val)
    is_listed = u.isin([float(c) for c, _ in factors])
    return F.when(is_listed, F.col(size) * factor).otherwise(F.col(size))


def sum_repeat_group(count_col: str, members: Sequence[str]) -> Column:
    """Sum of the first n members of a repeat group (n = ``count_col``).

    0 when n is null or 0; null when any of those members is null or n exceeds
    the members present.
    """
    n = F.coalesce(F.col(count_col).cast("int"), F.lit(0))
    arr = F.array(*[F.col(c) for c in members])
    firsts = F.slice(arr, F.lit(1), F.greatest(n, F.lit(0)))
    total = F.aggregate(firsts, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n <= 0, F.lit(0.0)).when(n > F.lit(len(members)), null_double()).otherwise(total)


def shed_columns(columns: Sequence[str], prefix: str = "shed_size_") -> list[str]:
    """The numbered repeat-group columns present, ordered by their numeric suffix."""
    found = [c for c in columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(found, key=lambda c: int(c[len(prefix):]))


def area_text(area: str, known: str, raw_size: str | None = None, unit: str | None = None,
              other_code: float | None = None) -> Column:
    """The converted area as report text when the respondent knows the size, else ''.

    With ``other_code``, a unit of that code shows the raw size followed by the
    unit column's name and the code.
    """
    text = F.coalesce(decimal_text(area), F.lit(""))
    if other_code is not None and raw_size is not None and unit is not None:
        suffix = f"{unit}{int(other_code)}"
        other = F.when(F.col(raw_size).isNotNull(), F.concat(decimal_text(raw_size), F.lit(suffix))).otherwise("")
        text = F.when(F.col(unit) == F.lit(float(other_code)), other).otherwise(text)
    return F.when(F.col(known) == 1, text).otherwise(F.lit(""))


def land_and_shed_areas(df: DataFrame, profile) -> DataFrame:
    """Areas in square metres, the shed total, and known areas as report text."""
    factors = profile.area_factors
    other = next((c for c, f in factors if f is None), None)
    sheds = shed_columns(df.columns)
    df = df.withColumns(
        {
            "land_comm_size_converted": convert_area("land_comm_size", "land_comm_um", factors),
            "land_ag_size_converted": convert_area("land_ag_size", "land_ag_um", factors),
            "shed_size_total": sum_repeat_group("shed_num_count", sheds),
        }
    )
    df = df.withColumn(
        "ofp_asset_shed_size_converted", convert_area("shed_size_total", "ofp_asset_shed_um", factors)
    )
    return df.withColumns(
        {
            "total_land_comm": area_text("land_comm_size_converted", "land_comm_know", "land_comm_size",
                                         "land_comm_um", other),
            "total_land_ag": area_text("land_ag_size_converted", "land_ag_know", "land_ag_size", "land_ag_um", other),
            "total_warehouses": area_text("ofp_asset_shed_size_converted", "ofp_asset_shed_size_know",
                                          "shed_size_total", "ofp_asset_shed_um", other),
        }
    )


STAFF_GROUPS = ("empl_paid", "empl", "empl_unpaid", "manager")


def staff_zero_fill(prefix: str) -> list[str]:
    return [f"{prefix}_manager", f"{prefix}_manager_men", f"{prefix}_manager_women",
            f"{prefix}_empl_unpaid_men", f"{prefix}_empl_unpaid_women"]


def headcount_flags(df: DataFrame, prefix: str) -> DataFrame:
    """Paid staff counts and 'Not available' flags for staff categories with nobody in them."""
    fill = [c for c in staff_zero_fill(prefix) if c in df.columns]
    df = df.fillna(0.0, subset=fill)
    df = df.withColumns(
        {
            f"{prefix}_empl_paid_{s}": F.col(f"{prefix}_empl_{s}") - F.col(f"{prefix}_empl_unpaid_{s}")
            for s in ("men", "women")
        }
    )
    cond = {}
    for g in STAFF_GROUPS:
        men, women = F.col(f"{prefix}_{g}_men"), F.col(f"{prefix}_{g}_women")
        cond[f"{prefix}_{g}_condition"] = F.when((men == 0) & (women == 0), F.lit(1)).otherwise(F.lit(0))
    df = df.withColumns(cond)
    return df.withColumns(
        {
            f"{prefix}_{g}_condition_label": F.when(F.col(f"{prefix}_{g}_condition") == 1, F.lit("Not available"))
            .otherwise(F.lit(""))
            for g in STAFF_GROUPS
        }
    )


def count_label(c: str, as_integer: bool) -> Column:
    """A count as report text: 'N/A' when missing; whole number (half to even) or decimal text."""
    x = F.col(c)
    text = F.rint(x).cast("long").cast("string") if as_integer else decimal_text(x)
    return F.coalesce(text, F.lit("N/A"))


def truck_labels(df: DataFrame, sizes: Sequence[str], as_integer: bool) -> DataFrame:
    return df.withColumns({f"trucksize_{s}_label": count_label(f"trucksize_{s}", as_integer) for s in sizes})
