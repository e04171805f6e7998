import datetime as dt
import random

from pyspark.sql import functions as F

from telemetra.operators import occupancy_model
from telemetra.sources.tables import LABELS_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_model_learns_occupancy_and_holds_out_whole_days(spark):
    # Made-up rooms for the test: occupancy raises CO2 and light.
    rng = random.Random(4)
    aligned, labels = [], []
    for label_id in range(120):
        src = f"s{label_id % 6}"
        start = T0 + dt.timedelta(hours=label_id)
        occupied = rng.random() < 0.4
        labels.append((label_id, src, start, start + dt.timedelta(minutes=30), occupied, None, "manual"))
        for b in range(60):
            t = start + dt.timedelta(seconds=30 * b)
            co2 = (850 if occupied else 450) + rng.gauss(0, 80)
            light = (300 if occupied else 40) + rng.gauss(0, 60)
            temp = None if rng.random() < 0.2 else 21 + rng.gauss(0, 1)
            aligned.append((src, t, co2, temp, 40.0, 1010.0, light if rng.random() > 0.1 else float("nan")))
    aligned_df = spark.createDataFrame(
        aligned, "source_id string, bucket_start timestamp, co2 double, temperature double, humidity double, "
                 "air_pressure double, illumination double")
    # A second observer saw the same; the same buckets must not be in training and test.
    labels += [(1000 + i, *rest) for i, *rest in labels[::2]]
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    out = occupancy_model.occupancy_classifier(aligned_df, labels_df).cache()
    accuracy = out.select(F.avg((F.col("occupied") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > 0.95
    train, test = occupancy_model.split_by_day(occupancy_model.labelled_buckets(aligned_df, labels_df))
    train_ids = {r.label_id for r in train.select("label_id").distinct().collect()}
    test_ids = {r.label_id for r in test.select("label_id").distinct().collect()}
    assert train_ids and test_ids and not (train_ids & test_ids)
    assert train.join(test, ["source_id", "bucket_start"]).isEmpty()
    assert {r.label_id for r in out.select("label_id").distinct().collect()} == test_ids
