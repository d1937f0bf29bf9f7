"""Sources and sinks: bronze landing, CSV, partitioned export, publishing, streaming."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mercato.schemas import RAW_SCHEMAS
from mercato.sources.csv import read_csv, write_csv
from mercato.sources.tables import LayerStore
from mercato.streaming import land_stream, read_landed, run_until_caught_up, sales_file_stream

T1 = dt.datetime(2025, 6, 9, 2, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 6, 10, 2, 0, tzinfo=dt.timezone.utc)


def sales(spark, n=5):
    # Sales lines made up for the test, with a repeated line and awkward text.
    rows = [(i, str(i), 10, 100, "2025-06-01", "10:00:00", "1", "9.99", "0.00", "cash", "ecommerce") for i in range(n)]
    rows.append(rows[0])
    rows.append((98, " 7 ", 10, 100, "\t2025-06-01", "10:00:00", " 1", "9.99 ", "0.00", "cash", "ecommerce"))
    rows.append((99, 'say "hi", ok', 10, 100, "2025-06-01", "10:00:00", "1", "9.99", "", "café, tarjeta", "ecommerce"))
    return spark.createDataFrame(rows, RAW_SCHEMAS["pos_transactions"])


def test_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "csv")
    df = sales(spark)
    write_csv(df, path)
    back = read_csv(spark, path, RAW_SCHEMAS["pos_transactions"])
    expected = sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert sorted(map(tuple, back.collect())) == expected
    with open(os.path.join(path, "bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("sale_id,member_id,store_id,product_id,sale_date,sale_time,quantity,unit_price,discount,payment_type,channel\n")
        fh.write("not-a-number,1,10,100,2025-06-01,10:00:00,1,1,0,cash,ecommerce\n")  # malformed id, made up for the test
    with pytest.raises(Exception):
        read_csv(spark, path, RAW_SCHEMAS["pos_transactions"]).collect()


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    path, df = str(tmp_path / "csv"), sales(spark, 20).coalesce(1)
    write_csv(df, path, rows_per_file=10)
    back = read_csv(spark, path, RAW_SCHEMAS["pos_transactions"])
    assert len(back.inputFiles()) == 3 and back.count() == 23


def test_csv_keeps_line_breaks_in_text(spark, tmp_path):
    schema = RAW_SCHEMAS["store_master"]
    rows = [(1, 'Two\nlines, "quoted"', None, " padded ", "Perú", 5, "true", "2025-01-01"), (2, "\r\n", *[None] * 6)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), schema).collect())) == rows


def test_stream_landing_survives_restart(spark, tmp_path):
    inbox, landed, ckpt = (str(tmp_path / p) for p in ("inbox", "bronze", "ckpt"))
    df = sales(spark, 20)
    parts = df.withColumn("__a", F.pmod(F.col("sale_id"), F.lit(4)))
    for wave in ((0, 1), (2, 3)):
        for a in wave:
            parts.where(F.col("__a") == a).drop("__a").write.parquet(f"{inbox}/arrival={a}")
        stream = sales_file_stream(spark, f"{inbox}/arrival=*", max_files_per_trigger=1)
        run_until_caught_up(land_stream(stream, landed, ckpt, "src"))
    got = sorted(tuple(r) for r in read_landed(spark, landed).drop("ingestion_timestamp", "source_system").collect())
    assert got == sorted(tuple(r) for r in df.collect())


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    def __init__(self, master, configured=None, current=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master, current)


def test_shared_dir_prefers_the_configured_folder():
    from mercato.session import new_work_dir, shared_dir

    session = _Session("yarn", configured="hdfs://cluster/shared/", current="hdfs://cluster/other")
    assert shared_dir(session) == "hdfs://cluster/shared"
    assert shared_dir(_Session("yarn", current="hdfs://cluster/other/")) == "hdfs://cluster/other"
    first, second = new_work_dir(session, "gold"), new_work_dir(session, "gold")
    assert first.startswith("hdfs://cluster/shared/mercato/gold-") and first != second


def test_shared_dir_is_required_on_a_cluster_but_made_in_local_mode():
    from mercato.session import shared_dir

    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))
    local = _Session("local[4]")
    made = shared_dir(local)
    assert os.path.isdir(made) and local.sparkContext.getCheckpointDir() == made
    assert shared_dir(local) == made


def test_written_tables_are_well_compressed(spark, tmp_path):
    table = LayerStore(spark, str(tmp_path)).write("numbers", spark.range(3))
    assert table.count() == 3 and all(f.endswith(".zstd.parquet") for f in table.inputFiles())
