"""Fixed-size samples: repeatable, growing, and datasets themselves."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from tripzones.plans import jobs, samples
from tripzones.sources.tables import TRIP_TABLES, read_table


def test_sample_is_a_dataset_with_the_rows_of_smallest_hashes(spark, sf0001, scratch):
    listed = jobs.sample_datasets(spark, sf0001, scratch, size=3)
    files = defaultdict(list)
    for table in TRIP_TABLES:
        trips = read_table(spark, sf0001, table)
        _, pickup, dropoff = samples.TIMES[table]
        for month, *times in trips.select("source_month", samples.time_text(trips, pickup), samples.time_text(trips, dropoff)).collect():
            draw = hashlib.md5("|".join(["42", table, *times]).encode()).hexdigest()
            files[table, month].append((draw, *times))
        assert read_table(spark, scratch, table).columns == trips.columns
    wanted = Counter((*key, *row[1:]) for key, rows in files.items() for row in sorted(rows)[:3])
    assert Counter(map(tuple, listed.collect())) == wanted
    # The jobs run on the sample as on the whole.
    assert jobs.heat_map_daily(spark, scratch).count() > 0 and jobs.zone_dimension(spark, scratch).count() == 265


def test_partitioning_makes_no_difference_and_more_only_adds(spark, sf0001):
    trips = read_table(spark, sf0001, "green_trips")
    rows = lambda df, size: Counter(map(str, samples.sample_months(df, "green_trips", size, 1).collect()))
    few = rows(trips, 2)
    assert few == rows(trips.repartition(7), 2) and few <= rows(trips, 5)
