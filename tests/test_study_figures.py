"""A generated log of 360,129 sessions gives the study's published figures."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.plans import study
from funnelkit.sources.export import CATEGORY_RULES_SCHEMA, GA_EVENTS_SCHEMA, ExportTables

# Stage: sessions, retention, drop-off, cumulative rate.
FUNNEL = {
    "session_start": (360129, None, None, 100.0),
    "view_item": (88165, 24.48, 75.52, 24.5),
    "add_to_cart": (15188, 17.23, 82.77, 4.2),
    "begin_checkout": (11106, 73.12, 26.88, 3.1),
    "add_shipping_info": (11105, 99.99, 0.01, 3.1),
    "add_payment_info": (6815, 61.37, 38.63, 1.9),
    "purchase": (4848, 71.14, 28.86, 1.3),
}
# Class: sessions, percentage.
CLASSES = {"pass_to_view_item": (88165, 24.5), "explore_fail": (140026, 38.9), "instantly_fail": (131938, 36.6)}
# Class: sessions and percentage of the class for each depth.
DEPTHS = {
    "pass_to_view_item": {"0": (40, 0.05), "1": (43992, 49.9), "2": (12584, 14.27), "3": (7439, 8.44),
                          "4": (5420, 6.15), "5+": (18690, 21.2)},
    "explore_fail": {"1": (107624, 76.86), "2": (17201, 12.28), "3": (6898, 4.93), "4": (3479, 2.48), "5+": (4824, 3.45)},
    "instantly_fail": {"0": (131938, 100.0)},
}
# Category: sessions and share of the class's category counts, for each class in the order of CLASSES.
CATEGORIES = {
    "Accessories": ((12111, 0.0699), (1678, 0.0091), (321, 0.0612)),
    "Apparel": ((63650, 0.3675), (69607, 0.378), (1882, 0.3587)),
    "Campus_Collection": ((9736, 0.0562), (8766, 0.0476), (11, 0.0021)),
    "Clearance": ((13476, 0.0778), (13834, 0.0751), (41, 0.0078)),
    "eco_friendly": ((7748, 0.0447), (7776, 0.0422), (13, 0.0025)),
    "Electronics": ((454, 0.0026), (157, 0.0009), (403, 0.0768)),
    "Gift_Cards": ((91, 0.0005), (169, 0.0009), (13, 0.0025)),
    "Lifestyle": ((26902, 0.1553), (24527, 0.1332), (596, 0.1136)),
    "New": ((10677, 0.0617), (12197, 0.0662), (204, 0.0389)),
    "Office": ((6188, 0.0357), (1070, 0.0058), (96, 0.0183)),
    "Shop_by_Brand": ((12055, 0.0696), (33573, 0.1823), (1657, 0.3158)),
    "Stationery": ((10097, 0.0583), (10801, 0.0587), (10, 0.0019)),
}


def _log(spark) -> ExportTables:
    """Each class is a range of session ids; the first ids of a class get its events."""
    sid, events = F.col("id"), []

    def add(first: int, count: int, name: str, second: int, path: str = "/") -> None:
        event = F.struct(F.lit(name).alias("name"), F.lit(second).alias("second"), F.lit(path).alias("path"))
        events.append(F.when((sid >= first) & (sid < first + count), event))

    for step, (stage, figures) in enumerate(FUNNEL.items()):
        add(0, figures[0], stage, step)
    first = 0
    for at, (name, (size, _)) in enumerate(CLASSES.items()):
        for depth in range(1, 6):
            deeper = sum(n for label, (n, _) in DEPTHS[name].items() if int(label[0]) >= depth)
            add(first, deeper, "page_view", 10 + depth, f"/p{depth}")
        for category, counts in CATEGORIES.items():
            add(first, counts[at][0], "other", 20, f"/c/{category}")
        first += size
    rows = spark.range(first).select("id", F.inline(F.array_compact(F.array(*events))))
    known = {
        "event_timestamp": "timestamp_ntz'2025-10-10 12:00:00' + make_dt_interval(0, 0, 0, second)",
        "event_name": "name", "user_pseudo_id": "string(id)",
        "event_params": "array(struct('ga_session_id', struct(null, 1L, null)), "
                        "struct('page_location', struct('https://shop.example' || path, null, null)))",
    }
    log = rows.select(*[F.expr(known.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(GA_EVENTS_SCHEMA)])
    rules = [(i, f"^/c/{c.lower()}$", c, True) for i, c in enumerate(CATEGORIES)]
    return ExportTables(events=log, rules=spark.createDataFrame(rules, CATEGORY_RULES_SCHEMA), catalog=None)


def test_published_figures(spark, tmp_path):
    t = study.with_stored_sessions(_log(spark), str(tmp_path / "sessions"))
    assert {r.stage: (r.cnt, r.retention_rate, r.drop_off_rate, r.cumulative_rate)
            for r in study.funnel_report(t).collect()} == FUNNEL
    assert {r.session_type: (r.total_sessions, r.percentage) for r in study.segment_report(t).collect()} == CLASSES
    assert {(r.fail_type, r.depth_bin): (r.session_cnt, r.pct) for r in study.depth_distribution(t).collect()} == {
        (c, b): figures for c, bins in DEPTHS.items() for b, figures in bins.items()}
    assert {(r.fail_type, r.category): (r.session_cnt, r.ratio) for r in study.category_demand(t).collect()} == {
        (c, name): figures[at] for name, figures in CATEGORIES.items() for at, c in enumerate(CLASSES)}
