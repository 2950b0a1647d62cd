"""Streaming ledger ingest and daily totals survive restarts; claim upsert is idempotent.

The ledger lines here are made up for the test.
"""

import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from covermart.sources.schemas import SCHEMAS
from covermart.streaming import claims as claim_state
from covermart.streaming import ledger as ledger_stream
from tests.helpers import DAY, make_mart, money

T0 = 1_700_000_000_000


def _line(i, posted_day, amount, kind="premium"):
    return (i, "P1", None, None, None, kind, money(amount), T0 + posted_day * DAY, T0, T0 + DAY,
            None, None, None, None)


def _write(spark, folder, name, rows):
    """Land one new ledger file ``name.parquet`` in ``folder``, as an upstream writer would."""
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    df = spark.createDataFrame(rows, SCHEMAS["financial_transaction"])
    df.coalesce(1).write.parquet(f"{staging}/out")
    part = [f for f in os.listdir(f"{staging}/out") if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staging}/out/{part}", f"{folder}/{name}.parquet")


def test_ingest_each_id_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    _write(spark, src, "b1", [_line(1, 100, 10), _line(2, 101, 20), _line(1, 100, 10)])
    q = ledger_stream.ingest_ledger(ledger_stream.read_ledger_stream(spark, src), table, ckpt)
    q.awaitTermination()
    # Restart: a copy of id 2, a line 59 days late and a new line arrive.
    _write(spark, src, "b2", [_line(2, 101, 20), _line(3, 160, 5), _line(4, 101, 7)])
    _write(spark, src, "b3", [_line(5, 102, 1)])
    q = ledger_stream.ingest_ledger(ledger_stream.read_ledger_stream(spark, src), table, ckpt)
    q.awaitTermination()
    # A third run with nothing new changes nothing.
    q = ledger_stream.ingest_ledger(ledger_stream.read_ledger_stream(spark, src), table, ckpt)
    q.awaitTermination()
    got = ledger_stream.read_ingested(spark, table)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("merge_every", [100, 2, 1])
def test_daily_totals_match_batch_after_restart(spark, merge_every):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, updates, ckpt = f"{base}/in", f"{base}/updates", f"{base}/ckpt"
    _write(spark, src, "b1", [_line(1, 100, 10), _line(2, 100, 20, "tax"), _line(3, 130, 5)])
    ledger_stream.run_daily_totals(ledger_stream.read_ledger_stream(spark, src), updates, ckpt, merge_every=merge_every).awaitTermination()
    _write(spark, src, "b2", [_line(4, 100, 1), _line(1, 100, 10), _line(5, 131, 2)])
    ledger_stream.run_daily_totals(ledger_stream.read_ledger_stream(spark, src), updates, ckpt, merge_every=merge_every).awaitTermination()
    got = {(r.day, r.type): (r.amount, r.line_count)
           for r in ledger_stream.current_daily_totals(spark, updates).collect()}
    lines = spark.read.parquet(src).dropDuplicates(["id"])
    from covermart.functions.temporal import format_ymd
    want = {(r.day, r.type): (r.amount, r.line_count) for r in
            lines.groupBy(format_ymd("posted_timestamp", sep="-").alias("day"), "type")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count("*").alias("line_count"))
            .collect()}
    assert got == want
    assert got[(list(got)[0][0], "premium")][0] in (Decimal("11.00"), Decimal("5.00"), Decimal("2.00"))


def _claim(loc, versions):
    return dict(locator=loc, policy_locator="P1", product_name="personal-auto", created_timestamp=T0,
                discarded=False, versions=versions)


def test_claim_upsert_idempotent_and_order_free(spark):
    v1 = [(1, "open", T0 + 1, T0, T0)]
    v2 = [(1, "open", T0 + 1, T0, T0), (2, "closed", T0 + 5, T0, T0), (3, "review", T0 + 5, T0, T0)]
    older = make_mart(spark, claim=[_claim("C1", v1), _claim("C2", None)]).claim
    newer = make_mart(spark, claim=[_claim("C1", v2)]).claim
    path_a = tempfile.mkdtemp(prefix="claims-", dir="/tmp") + "/t"
    path_b = tempfile.mkdtemp(prefix="claims-", dir="/tmp") + "/t"
    claim_state.upsert_claim_state(older, path_a)
    claim_state.upsert_claim_state(newer, path_a)
    a = claim_state.upsert_claim_state(newer, path_a).collect()
    claim_state.upsert_claim_state(newer, path_b)
    b = claim_state.upsert_claim_state(older, path_b).collect()
    assert sorted(a) == sorted(b)
    assert [(r.claim_locator, r.version_id, r.claim_status) for r in a] == [("C1", 3, "review")]


def test_interrupted_upsert_leaves_the_table(spark):
    path = tempfile.mkdtemp(prefix="claims-", dir="/tmp") + "/t"
    assert claim_state.read_claim_state(spark, path).count() == 0
    claims = make_mart(spark, claim=[_claim("C1", [(1, "open", T0 + 1, T0, T0)])]).claim
    before = claim_state.upsert_claim_state(claims, path).collect()
    failing = claims.withColumn("discarded", F.raise_error(F.lit("stopped half-way")).cast("boolean"))
    with pytest.raises(Exception, match="stopped half-way"):
        claim_state.upsert_claim_state(failing, path)
    assert claim_state.read_claim_state(spark, path).collect() == before
    later = make_mart(spark, claim=[_claim("C1", [(2, "closed", T0 + 2, T0, T0)])]).claim
    assert [r.claim_status for r in claim_state.upsert_claim_state(later, path).collect()] == ["closed"]


def test_claim_stream_merges_each_batch(spark):
    base = tempfile.mkdtemp(prefix="claims-stream-", dir="/tmp")
    src, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    schema = make_mart(spark).claim.schema
    first = [_claim("C1", [(1, "open", T0 + 1, T0, T0)]), _claim("C2", [(4, "open", T0 + 2, T0, T0)])]
    later = [_claim("C1", [(1, "open", T0 + 1, T0, T0), (2, "closed", T0 + 9, T0, T0)]),
             _claim("C2", [(3, "open", T0 + 1, T0, T0)])]
    for name, rows in (("a", first), ("b", later)):
        staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        make_mart(spark, claim=rows).claim.coalesce(1).write.parquet(f"{staging}/out")
        part = [f for f in os.listdir(f"{staging}/out") if f.startswith("part-")][0]
        os.makedirs(src, exist_ok=True)
        shutil.copy(f"{staging}/out/{part}", f"{src}/{name}.parquet")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        claim_state.upsert_claim_stream(stream, table, ckpt).awaitTermination()
    got = {r.claim_locator: (r.version_id, r.claim_status) for r in claim_state.read_claim_state(spark, table).collect()}
    # C2's later file carries an older revision, which never overwrites the newer one.
    assert got == {"C1": (2, "closed"), "C2": (4, "open")}
