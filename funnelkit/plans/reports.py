"""Presentation tables derived from the core results, the CSV round trip, and the
study export that writes every core result to its own CSV folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.rounding import round_half_up
from funnelkit.functions.text import CLASS_LABELS, caption, map_labels, percent_text, thousands
from funnelkit.operators.sessions import DEPTH_BINS, EXPLORED, INSTANT, REACHED
from funnelkit.operators.shares import order_by_key_list
from funnelkit.plans import study
from funnelkit.sources.export import ExportTables
from funnelkit.sources.summary_csv import read_summary_csv, write_summary_csv
from funnelkit.sources.workspace import job_dir, new_run_dir, remove_run_dir

FUNNEL_REPORT_SCHEMA = ("step bigint, stage string, cnt bigint, prev_cnt bigint, retention_rate double, "
                        "drop_off_rate double, cumulative_rate double")
# Display order of the classes in the study's class chart.
DISPLAY_ORDER = [INSTANT, EXPLORED, REACHED]
COMPARED = [EXPLORED, REACHED]


def _literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def rated_funnel_steps(t: ExportTables, focus: str = "view_item") -> DataFrame:
    """Funnel steps with a retention rate, except the focus step."""
    r = study.funnel_report(t)
    return (r.where(F.col("retention_rate").isNotNull() & (F.col("stage") != F.lit(focus)))
             .select("step", "stage", "retention_rate"))


def category_class_matrix(t: ExportTables) -> DataFrame:
    """Category ratios of the two compared classes side by side, as percentages."""
    d = study.category_demand(t).where(F.col("fail_type").isin(*COMPARED))
    pct = round_half_up(F.col("ratio") * F.lit(100), 2)
    return (d.groupBy("category")
             .pivot("fail_type", COMPARED)
             .agg(F.first(pct))
             .select("category", F.col(EXPLORED).alias("explore_fail_pct"),
                     F.col(REACHED).alias("pass_to_view_item_pct")))


def category_rank_by_reached(t: ExportTables, anchor: str = REACHED) -> DataFrame:
    """Every class's categories in the anchor class's order of ratio (highest first)."""
    d = study.category_demand(t)
    ranks = (d.where(F.col("fail_type") == anchor)
              .select("category", F.row_number().over(
                  Window.orderBy(F.desc("ratio"), F.asc("category"))).cast("long").alias("position")))
    return d.join(ranks, "category", "inner").select("fail_type", "category", "position", "ratio")


def present_depth_bins(t: ExportTables, fail_type: str = EXPLORED) -> DataFrame:
    """The canonical depth bins present for one class, in canonical order."""
    spark = t.events.sparkSession
    canon = _literal_rows(spark, [(i + 1, b) for i, b in enumerate(DEPTH_BINS)], "canon long, depth_bin string")
    present = (study.depth_distribution(t).where(F.col("fail_type") == fail_type)
               .select(F.col("depth_bin").cast("string").alias("depth_bin")))
    kept = canon.join(present, "depth_bin", "left_semi")
    return kept.select(F.row_number().over(Window.orderBy("canon")).cast("long").alias("position"), "depth_bin")


def segment_display_order(t: ExportTables) -> DataFrame:
    """Class sizes in the fixed display order, with a position; absent classes give nulls."""
    ordered = order_by_key_list(study.segment_report(t), "session_type", DISPLAY_ORDER, t.events.sparkSession)
    return ordered.select("position", "session_type", "total_sessions", "percentage")


def segment_captions(t: ExportTables) -> DataFrame:
    """Display texts of the class sizes: count, share and a three-line caption."""
    s = study.segment_report(t)
    return (s.withColumn("count_text", thousands(F.col("total_sessions")))
             .withColumn("share_text", percent_text(F.col("percentage"), 1))
             .withColumn("caption", caption(F.col("session_type"), F.col("count_text"), F.col("share_text")))
             .select("session_type", "count_text", "share_text", "caption"))


def compared_sessions(t: ExportTables) -> DataFrame:
    """Sessions of the two compared classes, flagged for the target class, with display labels."""
    f = study.facts(t).where(F.col("fail_type").isin(*COMPARED))
    return f.select("user_pseudo_id", "ga_session_id", "fail_type",
                    F.coalesce(F.col("fail_type") == F.lit(EXPLORED), F.lit(False)).alias("is_focus"),
                    map_labels(F.col("fail_type"), CLASS_LABELS).alias("label"))


def summary_csv_roundtrip(t: ExportTables, folder: str | None = None) -> DataFrame:
    """The funnel report written as headed CSV and read back with its explicit schema."""
    spark = t.events.sparkSession
    path = folder or new_run_dir(spark, "summary_csv_roundtrip")
    write_summary_csv(study.funnel_report(t), path)
    return read_summary_csv(spark, path, FUNNEL_REPORT_SCHEMA)


# The results the study exports, in the order it presents them.
STUDY_RESULTS = {
    "funnel_report": study.funnel_report,
    "segment_report": study.segment_report,
    "category_demand": study.category_demand,
    "depth_distribution": study.depth_distribution,
    "external_factors": study.external_factors,
    "baseline_ctr": study.baseline_ctr,
    "average_order_value": study.average_order_value,
    "ab_sample_size": study.ab_sample_size,
}


def study_export(t: ExportTables, out_dir: str | None = None) -> DataFrame:
    """Run the core study and write each result as headed CSV under ``out_dir/<result>``.

    The session facts are computed once and stored in a work folder of this run
    under the shared folder; every result is then derived from that table, and
    the work folder is removed at the end. Every result replaces its
    earlier output (overwrite, never append), so a rerun after a stop completes
    the missing results and leaves identical files. The
    returned table lists each result with the rows written, counted from the files.
    """
    spark = t.events.sparkSession
    out_dir = out_dir or job_dir(spark, "study_export")
    work = new_run_dir(spark, "study_export_sessions")
    try:
        stored = study.with_stored_sessions(t, work)
        written = []
        for name, analysis in STUDY_RESULTS.items():
            path = os.path.join(out_dir, name)
            write_summary_csv(analysis(stored).coalesce(1), path)
            written.append((name, spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()))
    finally:
        remove_run_dir(spark, work)
    return spark.createDataFrame(written, "result string, row_count bigint")
