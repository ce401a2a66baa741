"""Codebooks and answer labels.

A codebook lists, per survey variable, the codes of its choice list and their
labels. Two header dialects exist; both are normalised to
``variable, choice_list, value, label``. Decoding must never multiply
respondents, so (variable, value) keys that carry two different labels are
quarantined before any lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fieldscore.functions.expr import null_string

CODEBOOK_COLUMNS = ("variable", "choice_list", "value", "label")

# Header dialects of the two forms' codebooks: source column -> common name.
DIALECTS = {
    "farmer": {"original_name": "variable", "choice_labels": "choice_list", "value": "value", "Label": "label"},
    "retailer": {"name": "variable", "choice_list": "choice_list", "value": "value", "label": "label"},
}



def normalise_codebook(raw: DataFrame, dialect: str) -> DataFrame:
    """Rename either header dialect to the common columns, values unchanged."""
    mapping = DIALECTS[dialect]
    return raw.select(
        *[F.col(src).cast("double" if dst == "value" else "string").alias(dst) for src, dst in mapping.items()]
    )


def classify_codebook(codebook: DataFrame, yes_lists: tuple[str, str]) -> DataFrame:
    """(variable, class): 'yesno', 'yesno99', both, or 'other' when in neither list."""
    yes, yes99 = yes_lists
    in_list = (
        codebook.filter(F.col("choice_list").isin(yes, yes99))
        .select("variable", F.when(F.col("choice_list") == yes, "yesno").otherwise("yesno99").alias("class"))
        .distinct()
    )
    others = (
        codebook.select("variable")
        .distinct()
        .join(in_list.select("variable"), "variable", "left_anti")
        .withColumn("class", F.lit("other"))
    )
    return in_list.unionByName(others)


def codebook_conflicts(codebook: DataFrame) -> DataFrame:
    """Keys (variable, value) with two or more distinct non-null labels."""
    return (
        codebook.filter(F.col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("label").alias("n_labels"))
        .filter(F.col("n_labels") >= 2)
    )


def clean_codebook(codebook: DataFrame) -> DataFrame:
    """One label per (variable, value): exact repeats count once; conflicting keys are dropped.

    A null value is kept as its own key: it labels unanswered questions.
    """
    per_key = codebook.groupBy("variable", "value").agg(
        F.countDistinct("label").alias("_n_labels"), F.max("label").alias("label")
    )
    return per_key.filter(F.col("_n_labels") <= 1).select("variable", "value", "label")


def codebook_for(codebook: DataFrame, df: DataFrame) -> DataFrame:
    """The part of the codebook that labels columns of ``df``; the form bounds its size."""
    return codebook.filter(F.col("variable").isin(df.columns))


def collect_codebook(codebook: DataFrame) -> list[tuple[str, float | None, str | None]]:
    """The cleaned codebook on the driver, for building per-variable lookups.

    Only form metadata is collected; see ``codebook_for``.
    """
    return [(r["variable"], r["value"], r["label"]) for r in clean_codebook(codebook).collect()]


def variable_classes(codebook: DataFrame, yes_lists: tuple[str, str]) -> dict[str, set[str]]:
    """Variable names per class, collected (they decide the report's columns)."""
    out: dict[str, set[str]] = {"yesno": set(), "yesno99": set(), "other": set()}
    for r in classify_codebook(codebook, yes_lists).collect():
        out[r["class"]].add(r["variable"])
    return out


def double_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)}


def yes_no_label(c: Column) -> Column:
    """1 'Yes', 0 'No', anything else or null 'N/A'."""
    return F.when(c == 1, "Yes").when(c == 0, "No").otherwise("N/A")


def yes_no_unknown_label(c: Column, unknown_text: str = "I don't know") -> Column:
    """As ``yes_no_label`` with 99 as don't know."""
    return F.when(c == 1, "Yes").when(c == 0, "No").when(c == 99, unknown_text).otherwise("N/A")


def yes_no_variables(df: DataFrame, classes: dict[str, set[str]]) -> tuple[list[str], list[str]]:
    """Numeric columns in the yes/no list only, and in the yes/no/99 list (which wins)."""
    doubles = double_columns(df)
    y99 = sorted(v for v in classes["yesno99"] if v in doubles)
    y = sorted(v for v in classes["yesno"] if v in doubles and v not in classes["yesno99"])
    return y, y99


def yes_no_label_columns(df: DataFrame, classes: dict[str, set[str]], dont_know: dict[str, str]) -> dict[str, Column]:
    y, y99 = yes_no_variables(df, classes)
    out = {f"{v}_label": yes_no_label(F.col(v)) for v in y}
    out.update(
        {f"{v}_label": yes_no_unknown_label(F.col(v), dont_know.get(v, "I don't know")) for v in y99}
    )
    return out


def unpivot(df: DataFrame, ids: Sequence[str], variables: Sequence[str], value_type: str = "double") -> DataFrame:
    """Long form (ids..., variable, code) of the listed columns."""
    if not variables:
        return df.select(*ids, null_string().alias("variable"), F.lit(None).cast(value_type).alias("code")).filter(F.lit(False))
    return df.select(*ids, *[F.col(v).cast(value_type) for v in variables]).unpivot(
        list(ids), list(variables), "variable", "code"
    )


def yes_no_labels_long(df: DataFrame, id_col: str, classes: dict[str, set[str]],
                       dont_know: dict[str, str]) -> DataFrame:
    """One row per (respondent, yes/no variable) with the answer and its label."""
    y, y99 = yes_no_variables(df, classes)
    return with_yes_no_label(unpivot(df, [id_col], y + y99), y99, dont_know)


def with_yes_no_label(long: DataFrame, y99: Sequence[str], dont_know: dict[str, str]) -> DataFrame:
    """Add the label of each (variable, code); only the variables ``y99`` know the code 99."""
    code = F.col("code")
    unknown = F.lit("I don't know")
    for v, text in dont_know.items():
        unknown = F.when(F.col("variable") == v, F.lit(text)).otherwise(unknown)
    label = (
        F.when(code == 1, "Yes")
        .when(code == 0, "No")
        .when((code == 99) & F.col("variable").isin(y99), unknown)
        .otherwise("N/A")
    )
    return long.withColumn("label", label)


def decoded_variables(df: DataFrame, classes: dict[str, set[str]], skip: Sequence[str] = ()) -> list[str]:
    """Numeric variables of the table named in the codebook outside both yes/no lists."""
    doubles = double_columns(df)
    return sorted(v for v in classes["other"] if v in doubles and v not in skip)


def decode_long(df: DataFrame, id_col: str, variables: Sequence[str], codebook: DataFrame) -> DataFrame:
    """One row per (respondent, decoded variable): the code and its codebook label.

    The cleaned codebook has one row per key, so the left join keeps the row
    count; null answers meet the null-value row of their variable. The lookup
    side is form metadata.
    """
    long = unpivot(df, [id_col], variables)
    book = clean_codebook(codebook)
    cond = (long["variable"] == book["variable"]) & long["code"].eqNullSafe(book["value"])
    return long.join(book, cond, "left").select(long[id_col], long["variable"], long["code"],
                                                              book["label"])


def answer_frequencies(df: DataFrame, cohort: Sequence[str], classes: dict[str, set[str]], dont_know: dict[str, str],
                       codebook: DataFrame, several: str) -> DataFrame:
    """How many interviews of each cohort gave each answer: ``variable``, ``code``, ``label``, ``n`` and ``share``.

    Answers are counted before they are labelled, so labels meet one row per answer, not one per interview. The text
    column ``several`` holds any number of codes separated by white space; an interview counts once under each of them,
    or under null if it has none. ``share`` is among the cohort's interviews that answered the question.
    """
    cohort = list(cohort)
    y, y99 = yes_no_variables(df, classes)
    decoded = decoded_variables(df, classes)
    given = F.when(F.col("code").isNotNull(), F.col("n"))
    counts = unpivot(df, cohort, [*y, *y99, *decoded]).groupBy(*cohort, "variable", "code").agg(F.count("*").alias("n"))
    counts = counts.withColumn("answered", F.sum(given).over(Window.partitionBy(*cohort, "variable")))

    numbers = F.transform(F.split(F.coalesce(F.col(several), F.lit("")), r"\s+"), lambda t: t.try_cast("double"))
    codes = df.select(*cohort, F.array_distinct(F.filter(numbers, lambda x: x.isNotNull() & ~F.isnan(x))).alias("codes"))
    chosen = codes.select(*cohort, F.lit(several).alias("variable"), F.explode_outer("codes").alias("code"))
    answered = codes.groupBy(*cohort).agg(F.count_if(F.size("codes") > 0).alias("answered"))
    chosen = chosen.groupBy(*cohort, "variable", "code").agg(F.count("*").alias("n")).join(answered, cohort)

    book = clean_codebook(codebook)
    coded = counts.where(F.col("variable").isin(decoded)).unionByName(chosen)
    same = (coded["variable"] == book["variable"]) & coded["code"].eqNullSafe(book["value"])
    labelled = coded.join(book, same, "left").select(*[coded[c] for c in coded.columns], book["label"])
    both = with_yes_no_label(counts.where(F.col("variable").isin([*y, *y99])), y99, dont_know).unionByName(labelled)
    share = F.when(F.col("code").isNotNull(), F.col("n") / F.col("answered"))
    return both.select(*cohort, "variable", "code", "label", "n", share.alias("share"))


def decode_columns(df: DataFrame, variables: Sequence[str],
                   entries: list[tuple[str, float | None, str | None]]) -> dict[str, Column]:
    """``<variable>_label`` per decoded variable, as a lookup in one projection (no join).

    Map keys cannot be null, so a null answer takes its variable's null-value
    label separately.
    """
    by_var: dict[str, dict] = {}
    null_label: dict[str, str | None] = {}
    for var, value, label in entries:
        if value is None:
            null_label[var] = label
        else:
            by_var.setdefault(var, {})[value] = label
    out = {}
    for v in variables:
        pairs = by_var.get(v, {})
        if pairs:
            m = F.create_map(*[x for k, lab in sorted(pairs.items()) for x in (F.lit(k), F.lit(lab).cast("string"))])
            hit = F.try_element_at(m, F.col(v))
        else:
            hit = null_string()
        nl = null_label.get(v)
        out[f"{v}_label"] = F.when(F.col(v).isNull(), F.lit(nl).cast("string")).otherwise(hit)
    return out
