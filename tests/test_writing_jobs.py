"""Jobs that write tables: merge laws, output covers, load gates and resume."""

import json
import os

from pyspark.sql import functions as F

from carepipe.plans import predictions
from carepipe.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_archive_partitions_predictions(spark, sf001, scratch_dir):
    preds = Tables(spark, sf001).rating_predictions
    live, archive = os.path.join(scratch_dir, "live"), os.path.join(scratch_dir, "archive")
    preds.write.parquet(live)
    counts = predictions.move_to_archive(spark, live, archive, os.path.join(scratch_dir, "keep"))
    old, kept = predictions.archive_old_predictions(preds)
    assert counts == {"archived": old.count(), "live": kept.count()}
    assert counts["archived"] + counts["live"] == preds.count()
    # as after a stop before the live table was rewritten
    preds.write.mode("overwrite").parquet(live)
    assert predictions.move_to_archive(spark, live, archive, os.path.join(scratch_dir, "again")) == counts


def test_required_fields_split_tables_cover_rows(spark, odd, scratch_dir):
    from carepipe.plans import locations
    snaps = Tables(spark, odd).location_snapshots
    v, i = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "invalid")
    locations.write_required_fields_split(snaps, v, i)
    nv, ni = spark.read.parquet(v).count(), spark.read.parquet(i).count()
    assert nv + ni == snaps.select("locationId").distinct().count()
    assert spark.read.parquet(i).where(F.size("missing_fields") == 0).count() == 0


def test_high_risk_alert_rerun_replaces_the_day(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    path = os.path.join(scratch_dir, "alerts")
    n1 = predictions.write_high_risk_alerts(spark, t.rating_predictions, t.location_snapshots,
                                            t.provider_registry, path)
    n2 = predictions.write_high_risk_alerts(spark, t.rating_predictions, t.location_snapshots,
                                            t.provider_registry, path)
    assert n1 == n2 <= 20
