"""Rule-based findings for the sales and churn reports.

A finding is a row of (seq, rule, severity, subject, value, message). Each
rule set is one scan with a grouping-sets aggregate; the rules are then
evaluated over that small result, and only the rules that fire are emitted,
numbered from 1 in rule order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.columns import clean_measure, q

FINDING_COLUMNS = ["seq", "rule", "severity", "subject", "value", "message"]


def _finding(fires: Column, rule: str, severity: Column | str, subject: Column,
             value: Column, message: Column) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(fires.alias("fires"), F.lit(rule).alias("rule"), sev.alias("severity"),
                    subject.cast("string").alias("subject"), value.cast("double").alias("value"),
                    message.alias("message"))


def emit_findings(summary: DataFrame, findings: list[Column],
                  rules: Sequence[str] | None = None) -> DataFrame:
    """Keep the findings that fire (of the selected ``rules``, default all), in
    the given order, numbered from 1."""
    chosen = set(rules) if rules is not None else None
    kept = F.filter(F.array(*findings), lambda f: f["fires"])
    if chosen is not None:
        kept = F.filter(kept, lambda f: f["rule"].isin(*sorted(chosen)))
    return (summary.select(F.posexplode(kept).alias("pos", "f"))
            .select((F.col("pos") + 1).cast("int").alias("seq"), "f.rule", "f.severity",
                    "f.subject", "f.value", "f.message"))


def _extreme(key: Column, measure: Column, largest: bool) -> Column:
    """Aggregate struct (m, k) for the key with the largest (or smallest)
    measure, the smallest key on ties; m is the measure itself."""
    ok = key.isNotNull() & measure.isNotNull()
    if largest:
        return F.min(F.when(ok, F.struct((-measure).alias("m"), key.alias("k"))))
    return F.min(F.when(ok, F.struct(measure.alias("m"), key.alias("k"))))


def sales_insights(df: DataFrame, discount: str = "discount", profit: str = "profit",
                   category: str | None = "category", threshold: float = 0.4,
                   rules: Sequence[str] | None = None) -> DataFrame:
    """Heavy-discount-loss warning, then the best and the worst category by
    mean profit per line.

    ``discount_loss`` fires when at least one line has discount above
    ``threshold`` and negative profit (strict; NULL and NaN never match); its
    value is the number of such lines. The category rules need a category
    column and at least one category with a non-null profit.
    """
    has_cat = category is not None and category in df.columns
    base = df.select(
        (q(category) if has_cat else F.lit(None).cast("string")).alias("k"),
        clean_measure(df, discount).alias("d"), clean_measure(df, profit).alias("p"))
    grouped = base.groupingSets([["k"], []], "k").agg(
        F.count_if((F.col("d") > threshold) & (F.col("p") < 0)).alias("n_loss"),
        F.avg("p").alias("mean_p"), F.grouping_id().alias("gid"))
    by_cat, total = F.col("gid") == 0, F.col("gid") == 1
    summary = grouped.agg(
        F.max(F.when(total, F.col("n_loss"))).alias("n_loss"),
        _extreme(F.when(by_cat, F.col("k")), F.col("mean_p"), True).alias("best"),
        _extreme(F.when(by_cat, F.col("k")), F.col("mean_p"), False).alias("worst"))
    n_loss = F.coalesce(F.col("n_loss"), F.lit(0))
    best_k, best_v = F.col("best.k"), -F.col("best.m")
    worst_k, worst_v = F.col("worst.k"), F.col("worst.m")
    findings = [
        _finding(n_loss > 0, "discount_loss", "warning", F.lit(None), n_loss,
                 F.format_string(
                     "%d order lines were sold at more than %d%% discount and lost money; "
                     "review the discount policy.", n_loss, F.lit(int(threshold * 100)))),
        _finding(best_k.isNotNull(), "best_category", "info", best_k, best_v,
                 F.format_string("%s earns the highest mean profit per line (%.2f).",
                                 best_k, F.bround(best_v, 2))),
        _finding(worst_k.isNotNull(), "worst_category", "info", worst_k, worst_v,
                 F.format_string("%s earns the lowest mean profit per line (%.2f).",
                                 worst_k, F.bround(worst_v, 2))),
    ]
    return emit_findings(summary, findings, rules)


def churn_insights(df: DataFrame, churn: str = "churn_value", contract: str | None = "contract",
                   payment: str | None = "payment_method", limit_pct: float = 25.0,
                   rules: Sequence[str] | None = None) -> DataFrame:
    """Overall churn level against ``limit_pct``, the contract type with the
    highest churn and the payment method with the highest churn.

    ``churn_level`` always fires; its message shows the rate to one place,
    rounded half to even. A rule whose column is absent or all NULL is
    skipped. No minimum group size applies.
    """
    def key_or_null(name):
        present = name is not None and name in df.columns
        return q(name) if present else F.lit(None).cast("string")

    base = df.select(key_or_null(contract).alias("kc"), key_or_null(payment).alias("kp"),
                     clean_measure(df, churn).alias("c"))
    grouped = base.groupingSets([["kc"], ["kp"], []], "kc", "kp").agg(
        F.avg("c").alias("rate"), F.grouping_id().alias("gid"))
    by_contract, by_payment, total = (F.col("gid") == 1, F.col("gid") == 2,
                                      F.col("gid") == 3)
    summary = grouped.agg(
        F.max(F.when(total, F.col("rate") * 100)).alias("pct"),
        _extreme(F.when(by_contract, F.col("kc")), F.col("rate"), True).alias("rc"),
        _extreme(F.when(by_payment, F.col("kp")), F.col("rate"), True).alias("rp"))
    pct = F.col("pct")
    shown = F.format_string("%.1f", F.bround(pct, 1))
    level_sev = F.when(pct > limit_pct, F.lit("warning")).otherwise(F.lit("ok"))
    level_msg = F.when(
        pct > limit_pct,
        F.concat(F.lit("Churn rate is "), shown,
                 F.lit(f"%, above the {limit_pct:g}% mark; retention needs attention.")),
    ).otherwise(F.concat(F.lit("Churn rate is "), shown,
                         F.lit(f"%, within the {limit_pct:g}% mark.")))
    rc_k, rc_v = F.col("rc.k"), -F.col("rc.m")
    rp_k, rp_v = F.col("rp.k"), -F.col("rp.m")
    findings = [
        _finding(F.lit(True), "churn_level", level_sev, F.lit(None), pct, level_msg),
        _finding(rc_k.isNotNull(), "riskiest_contract", "warning", rc_k, rc_v,
                 F.format_string("%s: no other contract loses a larger share of its customers (%.1f%%).",
                                 rc_k, F.bround(rc_v * 100, 1))),
        _finding(rp_k.isNotNull(), "riskiest_payment", "warning", rp_k, rp_v,
                 F.format_string("%s: no other payment method loses a larger share of its customers (%.1f%%).",
                                 rp_k, F.bround(rp_v * 100, 1))),
    ]
    return emit_findings(summary, findings, rules)


def discount_loss_rule(df: DataFrame, **options) -> DataFrame:
    """Only the heavy-discount-loss warning (no row when no line qualifies)."""
    return sales_insights(df, rules=("discount_loss",), **options)


def category_profit_rule(df: DataFrame, **options) -> DataFrame:
    """Only the best and the worst category by mean profit per line."""
    return sales_insights(df, rules=("best_category", "worst_category"), **options)


def churn_level_rule(df: DataFrame, **options) -> DataFrame:
    """Only the overall churn level against the limit."""
    return churn_insights(df, rules=("churn_level",), **options)


def riskiest_contract_rule(df: DataFrame, **options) -> DataFrame:
    """Only the contract type with the highest churn."""
    return churn_insights(df, rules=("riskiest_contract",), **options)


def riskiest_payment_rule(df: DataFrame, **options) -> DataFrame:
    """Only the payment method with the highest churn."""
    return churn_insights(df, rules=("riskiest_payment",), **options)
