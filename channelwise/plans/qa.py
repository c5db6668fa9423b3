"""The QA track: rules over staged orders that produce a flagged-issues report.

Stages and rules, in report order:

* **schema** — missing columns, type and nullability mismatches (per contract
  column), unexpected columns, raw transaction ids that repeat;
* **standardization** — unparseable timestamps and revenues, non-positive
  revenue, whitespace-stripped ids that repeat;
* **validation** — unexpected channels, future-dated orders, revenue
  outliers (sample deviation, copies included), missing critical values.

Rules never remove rows, so copies count toward statistics and a row can
raise several issues.  All row rules are evaluated in one pass over the
working frame: each row yields an array of the issues it raises, which is
then exploded; the outlier statistics are a scalar subquery broadcast to
that pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.config import CHANNELS, DEFAULT_AS_OF, ORDER_COLUMNS, OUTLIER_K
from channelwise.functions.parse import ntz_literal, parse_dmy_hm, parse_money_lenient
from channelwise.functions.render import fixed2, py_str, with_py_float_repr
from channelwise.functions.text import fold_case, strip_whitespace, title_case
from channelwise.operators.numbering import number_rows
from channelwise.plans import schema_check
from channelwise.session import materialized
from channelwise.sources.sinks import write_issue_report
from channelwise.sources.staging import read_schema_contract, read_staging_orders, read_stored

STAGES = ("schema", "standardization", "validation")
ISSUE_COLUMNS = ["grp", "k1", "k2", "export_file", "line_no", "stage", "rule", "issue"]


# --------------------------------------------------------------------------- working frame


def working_frame(staged: DataFrame) -> DataFrame:
    """Staged orders standardized as the QA track reads them.

    Text columns lose surrounding Unicode whitespace, channels are
    title-cased per letter run, the timestamp is parsed day-first without
    trimming and revenue is read leniently; raw timestamp and revenue stay.
    Columns that the export lacks stay out, except for the id, which is NULL
    then, since every message names it.
    """
    columns = {
        "customer_id": strip_whitespace("customer_id").alias("customer_id"),
        "order_timestamp": F.col("order_timestamp"),
        "channel": title_case(strip_whitespace("channel")).alias("channel"),
        "revenue": F.col("revenue"),
        "product": strip_whitespace("product").alias("product"),
    }
    parsed = {
        "order_timestamp": parse_dmy_hm("order_timestamp").alias("order_timestamp_clean"),
        "revenue": parse_money_lenient("revenue").alias("revenue_clean"),
    }
    has_id = "transaction_id" in staged.columns
    return staged.select(
        "export_file",
        "line_no",
        (strip_whitespace("transaction_id") if has_id else F.lit(None).cast("string")).alias("transaction_id"),
        *[c for name, c in columns.items() if name in staged.columns],
        *[c for name, c in parsed.items() if name in staged.columns],
    )


def revenue_stats(wf: DataFrame) -> Column:
    """Scalar ``struct(mean, std)`` of revenue_clean (sample deviation)."""
    return wf.select(
        F.struct(
            F.avg("revenue_clean").alias("mean"), F.stddev_samp("revenue_clean").alias("std")
        )
    ).scalar()


# --------------------------------------------------------------------------- row rules


@dataclass(frozen=True)
class RowRule:
    name: str
    stage: str
    grp: int
    k1: int
    column: str  # the staged column that the rule judges; without it the rule raises nothing
    fires: Callable[[dict], Column]
    message: Callable[[dict], Column]


def _tid() -> Column:
    return py_str(F.col("transaction_id"))


def _prefixed(*parts: Column | str) -> Column:
    return F.concat(
        F.lit("transaction_id "),
        _tid(),
        F.lit(": "),
        *[F.lit(p) if isinstance(p, str) else p for p in parts],
    )


def _missing_text(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


ROW_RULES: list[RowRule] = [
    RowRule(
        "qa_unparseable_timestamp",
        "standardization",
        3,
        0,
        "order_timestamp",
        lambda e: F.col("order_timestamp_clean").isNull(),
        lambda e: _prefixed("unparseable order_timestamp '", py_str(F.col("order_timestamp")), "'"),
    ),
    RowRule(
        "qa_unparseable_revenue",
        "standardization",
        4,
        0,
        "revenue",
        lambda e: F.col("revenue_clean").isNull(),
        lambda e: _prefixed("unparseable revenue '", py_str(F.col("revenue")), "'"),
    ),
    RowRule(
        "qa_non_positive_revenue",
        "standardization",
        5,
        0,
        "revenue",
        lambda e: F.col("revenue_clean") <= 0,
        lambda e: _prefixed("non-positive revenue ", F.col("__revenue_text")),
    ),
    RowRule(
        "qa_unexpected_channel",
        "validation",
        7,
        0,
        "channel",
        lambda e: ~F.coalesce(F.col("channel").isin(*e["channels"]), F.lit(False)),
        lambda e: _prefixed("unexpected channel '", py_str(F.col("channel")), "'"),
    ),
    RowRule(
        "qa_future_dated",
        "validation",
        8,
        0,
        "order_timestamp",
        lambda e: F.col("order_timestamp_clean") > ntz_literal(e["as_of"]),
        lambda e: _prefixed(
            "future-dated order ", F.date_format("order_timestamp_clean", "yyyy-MM-dd HH:mm:ss")
        ),
    ),
    RowRule(
        "qa_revenue_outlier",
        "validation",
        9,
        0,
        "revenue",
        lambda e: F.col("revenue_clean") > e["threshold"],
        lambda e: _prefixed(
            "revenue outlier ",
            F.col("__revenue_text"),
            " (mean=",
            fixed2(e["stats"]["mean"]),
            ", std=",
            fixed2(e["stats"]["std"]),
            ")",
        ),
    ),
]

CRITICAL_COLUMNS = ("customer_id", "channel", "revenue_clean")

MISSING_RULES: list[RowRule] = [
    RowRule(
        "qa_missing_critical",
        "validation",
        10,
        i,
        col.removesuffix("_clean"),
        (lambda c: (lambda e: _missing_text(c) if c != "revenue_clean" else F.col(c).isNull()))(col),
        (lambda c: (lambda e: _prefixed(f"missing {c}")))(col),
    )
    for i, col in enumerate(CRITICAL_COLUMNS, start=1)
]


def _env(wf: DataFrame, as_of: dt.datetime, k: float, channels: Sequence[str]) -> dict:
    env = {"as_of": as_of, "channels": list(channels)}
    if "revenue" in wf.columns:
        stats = revenue_stats(wf)
        env |= {"stats": stats, "threshold": stats["mean"] + F.lit(k) * stats["std"]}
    return env


def row_issues(
    wf: DataFrame,
    rules: Sequence[RowRule],
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: float = OUTLIER_K,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Issues raised by ``rules`` on each working-frame row, in one pass.

    Rules on a column that the frame lacks are left out: the schema check reports
    such a column once.
    """
    env = _env(wf, as_of, k, channels)
    rules = [r for r in rules if r.column in wf.columns]
    names = {r.name for r in rules}
    needs_text = None
    if "qa_non_positive_revenue" in names:
        needs_text = F.col("revenue_clean") <= 0
    if "qa_revenue_outlier" in names:
        c = F.col("revenue_clean") > env["threshold"]
        needs_text = c if needs_text is None else (needs_text | c)
    frame = wf
    if needs_text is not None:
        frame = with_py_float_repr(wf, "revenue_clean", "__revenue_text", F.coalesce(needs_text, F.lit(False)))
    entries = [
        F.when(
            F.coalesce(r.fires(env), F.lit(False)),
            F.struct(
                F.lit(r.grp).alias("grp"),
                F.lit(r.k1).alias("k1"),
                F.lit(0).alias("k2"),
                F.lit(r.stage).alias("stage"),
                F.lit(r.name).alias("rule"),
                r.message(env).alias("issue"),
            ),
        )
        for r in rules
    ] or [F.lit(None).cast("struct<grp int, k1 int, k2 int, stage string, rule string, issue string>")]
    return frame.select(
        "export_file", "line_no", "transaction_id", F.inline(F.array_compact(F.array(*entries)))
    )


# --------------------------------------------------------------------------- key rules


def _with_ids(staged: DataFrame) -> DataFrame:
    """``staged``, or no rows where it has no transaction ids that could repeat."""
    if "transaction_id" in staged.columns:
        return staged
    return staged.filter(F.lit(False)).withColumn("transaction_id", F.lit(None).cast("string"))


def duplicate_raw_keys_frame(staged: DataFrame) -> DataFrame:
    """Raw ids (ignoring case; NULLs form one group) on two or more staged rows."""
    g = _with_ids(staged).groupBy(fold_case("transaction_id").alias("__k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("export_file", "line_no", "transaction_id")).alias("__first"),
    )
    return g.filter(F.col("n") > 1).select(
        F.lit("schema").alias("stage"),
        F.concat(
            F.lit("Duplicate transaction_id '"),
            py_str(F.col("__first.transaction_id")),
            F.lit("' appears "),
            F.col("n").cast("string"),
            F.lit(" times"),
        ).alias("issue"),
        F.col("__first.export_file").alias("first_file"),
        F.col("__first.line_no").alias("first_line"),
    )


def duplicate_clean_keys_frame(wf: DataFrame) -> DataFrame:
    """Stripped ids (exact; NULLs form one group) on two or more staged rows."""
    g = wf.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("export_file", "line_no")).alias("__first")
    )
    return g.filter(F.col("n") > 1).select(
        F.lit("standardization").alias("stage"),
        F.concat(
            F.lit("Duplicate transaction_id '"),
            py_str(F.col("transaction_id")),
            F.lit("' in cleaned data"),
        ).alias("issue"),
        F.col("__first.export_file").alias("first_file"),
        F.col("__first.line_no").alias("first_line"),
    )


# --------------------------------------------------------------------------- the report


def _as_issues(df: DataFrame, grp, k1, k2, file_col, line_col, rule: str) -> DataFrame:
    return df.select(
        (F.lit(grp) if isinstance(grp, int) else grp).cast("int").alias("grp"),
        (F.lit(k1) if isinstance(k1, int) else k1).cast("int").alias("k1"),
        (F.lit(k2) if isinstance(k2, int) else k2).cast("int").alias("k2"),
        (F.lit(None).cast("string") if file_col is None else F.col(file_col)).alias("export_file"),
        (F.lit(None).cast("bigint") if line_col is None else F.col(line_col)).alias("line_no"),
        "stage",
        F.lit(rule).alias("rule"),
        "issue",
    )


def all_issues(
    staged: DataFrame,
    described: DataFrame,
    contract: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: float = OUTLIER_K,
) -> DataFrame:
    """Every issue with its rule and report sort keys (grp, k1, k2, file, line)."""
    parts = [
        _as_issues(schema_check.missing_columns_frame(described, contract), 0, F.col("ordinal"), 0, None, None, "qa_missing_columns"),
        _as_issues(schema_check.type_mismatch_frame(described, contract), 0, F.col("ordinal"), 1, None, None, "qa_type_mismatch"),
        _as_issues(schema_check.nullability_mismatch_frame(described, contract), 0, F.col("ordinal"), 2, None, None, "qa_nullability_mismatch"),
        _as_issues(schema_check.unexpected_columns_frame(described, contract), 1, F.col("position"), 0, None, None, "qa_unexpected_columns"),
    ]
    rows = row_issues(working_frame(staged), ROW_RULES + MISSING_RULES, as_of, k)
    clean_keys = duplicate_clean_keys_frame(working_frame(_with_ids(staged)))
    parts += [
        _as_issues(duplicate_raw_keys_frame(staged), 2, 0, 0, "first_file", "first_line", "qa_duplicate_raw_keys"),
        rows.select(*ISSUE_COLUMNS),
        _as_issues(clean_keys, 6, 0, 0, "first_file", "first_line", "qa_duplicate_clean_keys"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Issues of one rule in one export file are numbered in blocks of this many lines,
# so even a very large file is numbered by many tasks.
LINES_PER_BLOCK = 1_000_000


def report_frame(issues: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """``(position, stage, issue)`` in report order, numbered across tasks."""
    blocked = issues.withColumn("__line_block", F.floor(F.col("line_no") / lines_per_block))
    numbered = number_rows(
        blocked,
        ["grp", "k1", "k2", "export_file", "__line_block"],
        [F.col("line_no")],
        materialize=True,
    )
    return numbered.select("position", "stage", "issue")


def stage_summary_frame(issues: DataFrame) -> DataFrame:
    """The total (even when zero) and the count per stage that has issues."""
    total = issues.agg(F.count(F.lit(1)).alias("issues")).select(F.lit("total").alias("stage"), "issues")
    per_stage = issues.groupBy("stage").agg(F.count(F.lit(1)).alias("issues"))
    return total.unionByName(per_stage)


def issue_breakdown_frame(issues: DataFrame) -> DataFrame:
    """Issues per stage and rule."""
    return issues.groupBy("stage", "rule").agg(F.count(F.lit(1)).alias("issues"))


def order_issue_flags_frame(
    staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, k: float = OUTLIER_K
) -> DataFrame:
    """Per staged line, the sorted names of the row rules it breaks."""
    wf = working_frame(staged)
    missing_names = {1: "missing_customer_id", 2: "missing_channel", 3: "missing_revenue_clean"}
    rows = row_issues(wf, ROW_RULES + MISSING_RULES, as_of, k)
    named = rows.select(
        "export_file",
        "line_no",
        "transaction_id",
        F.when(F.col("rule") == "qa_missing_critical", F.element_at(
            F.create_map(*[x for i, n in missing_names.items() for x in (F.lit(i), F.lit(n))]), F.col("k1")
        )).otherwise(F.col("rule")).alias("rule"),
    )
    return named.groupBy("export_file", "line_no").agg(
        F.first("transaction_id").alias("transaction_id"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
    )


# --------------------------------------------------------------------------- jobs


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders with the business columns that are stored; a fixed schema alone would show absent ones as NULL."""
    stored = read_stored(spark, data_dir, "staging_orders").columns
    return read_staging_orders(spark, data_dir).drop(*[c for c in ORDER_COLUMNS if c not in stored])


def issues(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All QA issues of the staged orders, with rule names and sort keys."""
    return all_issues(
        _staged(spark, data_dir),
        schema_check.describe_table(spark, data_dir, "staging_orders"),
        read_schema_contract(spark, data_dir),
        as_of,
    )


def qa_working_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders standardized as the QA track reads them."""
    return working_frame(_staged(spark, data_dir))


def _single_rule(spark, data_dir, rule: RowRule, as_of=DEFAULT_AS_OF) -> DataFrame:
    return row_issues(working_frame(_staged(spark, data_dir)), [rule], as_of)


def _rule(name: str) -> RowRule:
    return next(r for r in ROW_RULES if r.name == name)


def qa_unparseable_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose timestamp does not parse day-first."""
    return _single_rule(spark, data_dir, _rule("qa_unparseable_timestamp")).select("stage", "issue", "export_file", "line_no")


def qa_unparseable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose revenue is not a number even after lenient cleaning."""
    return _single_rule(spark, data_dir, _rule("qa_unparseable_revenue")).select("stage", "issue", "export_file", "line_no")


def qa_non_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose leniently parsed revenue is zero or negative."""
    return _single_rule(spark, data_dir, _rule("qa_non_positive_revenue")).select("stage", "issue", "export_file", "line_no")


def qa_unexpected_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders whose standardized channel is not a known channel."""
    return _single_rule(spark, data_dir, _rule("qa_unexpected_channel")).select("stage", "issue", "export_file", "line_no")


def qa_future_dated(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Staged orders dated after the run time."""
    return _single_rule(spark, data_dir, _rule("qa_future_dated"), as_of).select("stage", "issue", "export_file", "line_no")


def qa_revenue_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders above mean + 3 sample standard deviations of revenue."""
    return _single_rule(spark, data_dir, _rule("qa_revenue_outlier")).select("stage", "issue", "export_file", "line_no")


def qa_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders missing a customer, channel or usable revenue, per column."""
    rows = row_issues(working_frame(_staged(spark, data_dir)), MISSING_RULES)
    return rows.select("stage", "issue", F.col("k1").alias("col_order"), "export_file", "line_no")


def qa_duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction ids that appear more than once, with their count."""
    return duplicate_raw_keys_frame(_staged(spark, data_dir))


def qa_duplicate_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-stripped transaction ids on more than one staged row."""
    return duplicate_clean_keys_frame(working_frame(_with_ids(_staged(spark, data_dir))))


def qa_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The numbered flagged-issues report."""
    return report_frame(issues(spark, data_dir, as_of))


def run_qa_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    run_at: dt.datetime | None = None,
    single_file: bool = False,
) -> tuple[str, DataFrame]:
    """Run the QA track: write the issue report and print its summary.

    The issues are materialized once (checkpoint) and feed both the report
    file and the summary.  Prints the total, then the count per stage,
    largest first.  Returns the report path and its numbered rows.
    """
    found = materialized(issues(spark, data_dir, as_of))
    report = report_frame(found)
    path = write_issue_report(report, out_dir, run_at, single_file)
    summary = {r.stage: r.issues for r in stage_summary_frame(found).collect()}
    print(f"Total issues flagged: {summary.pop('total', 0)}")
    for stage, n in sorted(summary.items(), key=lambda kv: (-kv[1], kv[0])):
        print(f"{stage} {n}")
    print(f"Report written to: {path}")
    return path, report


def qa_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total issues and issues per stage."""
    return stage_summary_frame(issues(spark, data_dir))


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per stage and rule, for the data-quality view."""
    return issue_breakdown_frame(issues(spark, data_dir))


def order_issue_flags(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every row rule each staged order line breaks."""
    return order_issue_flags_frame(_staged(spark, data_dir), as_of)
