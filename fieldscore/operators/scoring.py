"""Scorecards declared as data, and the operators that turn them into columns.

A scorecard is a list of categories; each category is a list of questions;
each question has an answer rule (binary, lookup, checklist, presence, first
match or a ratio) and a weight. Every rule yields one native ``Column``, so a
whole scorecard becomes a handful of wide projections that Catalyst fuses
into a single stage, for any number of cohorts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscore.functions.expr import band


# Rules render as Spark SQL text: one expression per output column keeps plan
# building to a single call into the JVM, however many boxes a question has.
def q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def d(x: float) -> str:
    """A double literal (a bare 0.5 would be a decimal in Spark SQL)."""
    return f"{float(x)!r}D"


def rnd_sql(x: str, digits: int) -> str:
    """Half-to-even rounding of the scaled double, as in ``expr.rnd``."""
    if digits == 0:
        return f"(rint({x}) + 0.0D)"
    scale = d(10 ** digits)
    return f"(rint(({x}) * {scale}) / {scale} + 0.0D)"


def ratio_sql(num: str, den: str) -> str:
    return f"try_divide({num}, nullif({den}, 0.0D))"


# ---------------------------------------------------------------- answer rules
@dataclass(frozen=True)
class Binary:
    """100 if the answer is 1, else 0 (null and 99 included)."""

    source: str

    def sql(self) -> str:
        return f"CASE WHEN {q(self.source)} = 1 THEN 100.0D ELSE 0.0D END"


@dataclass(frozen=True)
class Lookup:
    """Listed code to points; any other code or null scores 0."""

    source: str
    points: tuple[tuple[float, float], ...]

    def sql(self) -> str:
        whens = " ".join(f"WHEN {q(self.source)} = {d(code)} THEN {d(pts)}" for code, pts in self.points)
        return f"CASE {whens} ELSE 0.0D END"


@dataclass(frozen=True)
class Checklist:
    """Sum of box x points, left to right. One null box nulls the answer, even at 0 points."""

    boxes: tuple[tuple[str, float], ...]

    def sql(self) -> str:
        return "(" + " + ".join(f"{q(c)} * {d(p)}" for c, p in self.boxes) + ")"


@dataclass(frozen=True)
class Presence:
    """100 if a figure was given (0 counts as given), else 0."""

    source: str

    def sql(self) -> str:
        return f"CASE WHEN {q(self.source)} IS NOT NULL THEN 100.0D ELSE 0.0D END"


@dataclass(frozen=True)
class FirstMatch:
    """Points of the first listed code found as a substring of a multi-choice answer.

    Matching is by substring, so '12' matches '2'. No match scores 0; a
    missing answer scores ``missing``.
    """

    source: str
    points: tuple[tuple[str, float], ...]
    missing: float = 100.0

    def sql(self) -> str:
        c = q(self.source)
        whens = " ".join(f"WHEN contains({c}, '{code}') THEN {d(pts)}" for code, pts in self.points)
        return f"CASE WHEN {c} IS NULL THEN {d(self.missing)} {whens} ELSE 0.0D END"


@dataclass(frozen=True)
class NetworkLoyalty:
    """Loyal share of a farmer's network, for the markets the farmer serves.

    Selling products and inputs: (loyal product + loyal input) / (2 network) x 100;
    only products: loyal product / network x 100; only inputs: loyal input /
    network x 100; neither: 0. A zero or null network gives null. Unclamped.
    """

    sells_product: str = "cms_marketprod"
    sells_input: str = "cms_sellinput"
    loyal_product: str = "cms_loyals"
    loyal_input: str = "cms_loyalp"
    network: str = "cms_network"

    def sql(self) -> str:
        mp, si, n = f"{q(self.sells_product)} = 1", f"{q(self.sells_input)} = 1", q(self.network)
        lp, li = q(self.loyal_product), q(self.loyal_input)
        both = ratio_sql(f"({lp} + {li})", f"(2.0D * {n})")
        return (
            f"CASE WHEN {mp} AND {si} THEN {both} * 100.0D "
            f"WHEN {mp} THEN {ratio_sql(lp, n)} * 100.0D "
            f"WHEN {si} THEN {ratio_sql(li, n)} * 100.0D ELSE 0.0D END"
        )


@dataclass(frozen=True)
class Ratio:
    """numerator / denominator x 100, null for a zero or null divisor; not clamped or rounded."""

    numerator: str
    denominator: str

    def sql(self) -> str:
        return f"{ratio_sql(q(self.numerator), q(self.denominator))} * 100.0D"


Rule = Binary | Lookup | Checklist | Presence | FirstMatch | NetworkLoyalty | Ratio


# ---------------------------------------------------------------- structure
@dataclass(frozen=True)
class Question:
    stem: str
    rule: Rule
    weight: float
    score_col: str | None = None
    weighted_col: str | None = None

    @property
    def sc(self) -> str:
        return self.score_col or f"{self.stem}_sc"

    @property
    def scw(self) -> str:
        return self.weighted_col or f"{self.stem}_scw"


@dataclass(frozen=True)
class Category:
    name: str  # output column, e.g. 'cms_categ_scw'
    stat: str  # prefix of its cohort statistics, e.g. 'cms_categ'
    questions: tuple[Question, ...]
    weight: float = 0.20


@dataclass(frozen=True)
class Gate:
    """A condition a high scorer must meet: ``source`` = 1 passes, 0 fails."""

    name: str
    source: str
    reason: str


@dataclass(frozen=True)
class SkipRule:
    """When ``gate`` = ``value``, the ``dependents`` are forced to ``value``."""

    gate: str
    dependents: tuple[str, ...]
    value: float = 0.0


@dataclass(frozen=True)
class Scorecard:
    categories: tuple[Category, ...]
    gates: tuple[Gate, ...]
    zero_fill: tuple[str, ...] = ()
    skip_rules: tuple[SkipRule, ...] = ()
    threshold: float = 66.0
    cap: float = 66.0
    total: str = "total_sc"
    final: str = "total_sc_final"

    @property
    def questions(self) -> tuple[Question, ...]:
        return tuple(q for c in self.categories for q in c.questions)

    @property
    def category_cols(self) -> list[str]:
        return [c.name for c in self.categories]


NOT_REQUIRED = "Conditionality check not required"
PASSES = "Passes conditionality check"
FAILS = "FAILS conditionality check - cannot score above 66 because "


# ---------------------------------------------------------------- operators
def fill_zero(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Null becomes 0 in the listed columns that the table has; absent ones are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(0.0, subset=present) if present else df


def apply_skip_logic(df: DataFrame, rules: tuple[SkipRule, ...]) -> DataFrame:
    """Questions skipped by the form's routing take the gate's value."""
    for r in rules:
        gate = F.col(r.gate) == F.lit(r.value)
        df = df.withColumns({d: F.when(gate, F.lit(r.value)).otherwise(F.col(d)) for d in r.dependents})
    return df


def prepare_answers(df: DataFrame, card: Scorecard) -> DataFrame:
    """Routing repairs and zero fills that scoring expects."""
    return fill_zero(apply_skip_logic(df, card.skip_rules), card.zero_fill)


def answer_scores(df: DataFrame, card: Scorecard) -> DataFrame:
    """Add every question's 0-100 answer score (``<stem>_sc``)."""
    return df.withColumns({x.sc: F.expr(x.rule.sql()) for x in card.questions})


def weight_questions(df: DataFrame, card: Scorecard) -> DataFrame:
    """``<stem>_scw`` = answer score x question weight; null stays null."""
    return df.withColumns({x.scw: F.expr(f"{q(x.sc)} * {d(x.weight)}") for x in card.questions})


def category_scores(df: DataFrame, card: Scorecard) -> DataFrame:
    """Each category: rnd(weight x sum of its weighted scores, null as 0, in listed order, 1)."""
    cats = {}
    for c in card.categories:
        total = " + ".join(f"coalesce({q(x.scw)}, 0.0D)" for x in c.questions)
        cats[c.name] = F.expr(rnd_sql(f"({total}) * {d(c.weight)}", 1))
    return df.withColumns(cats)


def total_score(df: DataFrame, card: Scorecard) -> DataFrame:
    """The uncapped total: rnd(sum of the rounded categories in order, 1)."""
    return df.withColumn(card.total, F.expr(rnd_sql(" + ".join(q(c) for c in card.category_cols), 1)))


def apply_gates(df: DataFrame, card: Scorecard) -> DataFrame:
    """Conditionality checks and the capped total ``total_sc_final``."""
    checks = {}
    for g in card.gates:
        checks[g.name] = F.expr(
            f"CASE WHEN {q(card.total)} <= {d(card.threshold)} THEN '{NOT_REQUIRED}' "
            f"WHEN {q(g.source)} = 1 THEN '{PASSES}' WHEN {q(g.source)} = 0 THEN '{FAILS}{g.reason}' ELSE '0' END"
        )
    df = df.withColumns(checks)
    failed = " OR ".join(f"startswith({q(g.name)}, 'FAILS')" for g in card.gates)
    return df.withColumn(card.final, F.expr(f"CASE WHEN {failed} THEN {d(card.cap)} ELSE {q(card.total)} END"))


def score(df: DataFrame, card: Scorecard) -> DataFrame:
    """Answer, weighted, category, total and capped scores in one chain of projections."""
    df = prepare_answers(df, card)
    df = answer_scores(df, card)
    df = weight_questions(df, card)
    df = category_scores(df, card)
    df = total_score(df, card)
    return apply_gates(df, card)


# ---------------------------------------------------------------- bands
RED_TEXT = "Very immature, needs basic systems and mgmt practices"
YELLOW_TEXT = (
    "Average application of mgmt systems and practices, can improve operational and financial performance"
)
GREEN_TEXT = "Top performer, areas for improvement"


def performance_band(score_col: Column) -> Column:
    """Fixed bands on the uncapped total: at most 33, at most 66, above."""
    return band(score_col, [(33, "Basic Performance"), (66, "Moderate Performance")], "Top Performance")


def thirds_label(score_col: Column) -> Column:
    """The same fixed bands worded as thirds (they are not tertiles)."""
    return band(score_col, [(33, "Bottom 1/3"), (66, "Middle 1/3")], "Top 1/3")


def traffic_light(score_col: Column) -> Column:
    return band(score_col, [(33, "Red"), (66, "Yellow")], "Green")


def traffic_light_text(score_col: Column) -> Column:
    return band(score_col, [(33, RED_TEXT), (66, YELLOW_TEXT)], GREEN_TEXT)


def score_grouping(score_col: Column, maximum: float = 100.0) -> Column:
    """Basic at or below a third of the maximum, Top at or above two thirds, else Moderate."""
    return (
        F.when(score_col <= F.lit(maximum / 3), F.lit("Basic Performance"))
        .when(score_col >= F.lit(2 * maximum / 3), F.lit("Top Performance"))
        .otherwise(F.lit("Moderate Performance"))
    )


def score_bands(df: DataFrame, total: str = "total_sc", final: str = "total_sc_final") -> DataFrame:
    """All three banding schemes: performance band and thirds on the uncapped total,
    traffic light, its sentence and grouping on the capped one."""
    return df.withColumns(
        {
            "bd_ALP_scorce": performance_band(F.col(total)),
            "bd_project_top_scorce": thirds_label(F.col(total)),
            "total_sc_categ": traffic_light(F.col(final)),
            "total_sc_desc": traffic_light_text(F.col(final)),
            "total_sc_grouping": score_grouping(F.col(final)),
        }
    )
