"""Column expressions, display formatting, CSV catalogue and the processed file row cap."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelake.functions import expressions as X
from ridelake.operators import dashboard, marts
from ridelake.operators.cleaning import clean_trips
from ridelake.sources.layers import write_processed
from ridelake.sources.readers import load_zones, scan_trips, table_path
from tests.conftest import data_dir


def test_fixed_formatting_rounds_the_binary_value_half_to_even(spark):
    df = spark.createDataFrame([(2.5, 0), (0.125, 2), (2.675, 2), (1234.5, 1)], "x DOUBLE, d INT")
    got = [r[0] for r in df.select(
        F.when(F.col("d") == 0, X.format_fixed("x", 0))
        .when(F.col("d") == 1, X.format_fixed("x", 1))
        .otherwise(X.format_fixed("x", 2))).collect()]
    assert got == [f"{2.5:.0f}", f"{0.125:.2f}", f"{2.675:.2f}", f"{1234.5:.1f}"] == ["2", "0.12", "2.67", "1234.5"]


def test_counts_and_money(spark):
    row = spark.createDataFrame([(1234567, 1234.5, 12.345)], "n BIGINT, r DOUBLE, f DOUBLE").select(
        X.format_count("n").alias("n"), X.format_money("r").alias("r"), X.format_money("f", 2).alias("f")).first()
    assert tuple(row) == ("1,234,567", "$1,234", "$12.35") or tuple(row) == ("1,234,567", "$1,234", "$12.34")


def test_platform_and_flags(spark):
    codes = [("HV0003",), ("HV0005",), ("hv0003",), (" HV0003",), ("HV0004",), (None,)]
    df = spark.createDataFrame(codes, "c STRING")
    assert [r[0] for r in df.select(X.platform_name("c")).collect()] == ["Uber", "Lyft", "Other", "Other",
                                                                         "Other", "Other"]
    assert [r[0] for r in df.select(X.platform_name("c", default=None)).collect()][2:] == [None] * 4
    flags = spark.createDataFrame([("Y",), ("y",), (" Y",), ("Yes",), (None,)], "f STRING")
    assert [r[0] for r in flags.select(X.is_shared("f")).collect()] == [True, False, False, False, False]


def test_periods_labels_and_month_names(spark):
    df = spark.createDataFrame([(2024, 1), (2023, 12), (2020, 13)], "year INT, month INT")
    rows = df.select(X.period_label(), X.month_name("month"), X.month_name("month", "empty"),
                     X.next_period_start(), X.period_index()).collect()
    assert [r[0] for r in rows] == ["2024-01", "2023-12", "2020-13"]
    assert [r[1] for r in rows] == ["Enero", "Diciembre", "13"]
    assert rows[2][2] == ""
    assert rows[1][3] == datetime(2024, 1, 1)
    assert rows[0][4] - rows[1][4] == 1


def test_zone_catalogue_from_csv(spark, tmp_path):
    # A made-up catalogue with an extra column and the columns in another order.
    path = tmp_path / "zones.csv"
    path.write_text("service_zone,Zone,LocationID,Borough\nX,Airport,1,Queens\nY,N/A,2,NA\nZ,,3,\n")
    got = {r.LocationID: (r.Borough, r.Zone) for r in load_zones(spark, str(path)).collect()}
    assert got == {1: ("Queens", "Airport"), 2: (None, None), 3: (None, None)}


def test_processed_files_respect_the_row_cap(spark, tmp_path):
    d = data_dir("sf0.01")
    trips = clean_trips(scan_trips(spark, table_path(d, "trip_records")).where("year = 2024 AND month IN (1, 2)"),
                        load_zones(spark, table_path(d, "zone_lookup")))
    root = str(tmp_path / "processed")
    write_processed(spark, trips, root, [(2024, 1), (2024, 2)], max_records_per_file=100)
    sizes = []
    for base, _dirs, names in os.walk(root):
        sizes += [pq.ParquetFile(os.path.join(base, n)).metadata.num_rows for n in names if n.endswith(".parquet")]
    assert max(sizes) <= 100 and sum(sizes) == trips.count()


def test_summary_table_labels(spark):
    d = data_dir("sf0.001")
    trips = clean_trips(scan_trips(spark, table_path(d, "trip_records")),
                        load_zones(spark, table_path(d, "zone_lookup")))
    table = dashboard.platform_summary_table(marts.platform_by_year(trips), platforms=["Uber"])
    assert table.columns == ["Plataforma", "Ano", "Viajes", "Revenue", "Tarifa Prom.", "Millas Prom.", "Compartidos"]
    first = table.first()
    assert first["Revenue"].startswith("$") and first["Millas Prom."].endswith(" mi")


def test_sizes_and_file_names(spark):
    row = spark.createDataFrame([(2024, 3, 3 * 1048576, 2048.0)], "year INT, month INT, b BIGINT, mb DOUBLE").select(
        X.megabytes("b"), X.gigabytes("mb"), X.monthly_file_name(), X.period_folder("raw")).first()
    assert tuple(row) == (3.0, 2.0, "fhvhv_tripdata_2024-03.parquet", "raw/year=2024/month=03/")
