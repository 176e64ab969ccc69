"""Erasure of customers and copies without real ids."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from helpers import _norm
from parley.operators.summary import summarize
from parley.plans import privacy
from parley.schemas import MESSAGE_COLUMNS, MESSAGES_TABLE, ORDERS_TABLE
from parley.sources import tables, warehouse


def _multiset(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _is_of(value, ids):
    malformed, _, f = brute.decode(value)
    if malformed:
        return any(re.search(rf"(?<![0-9]){i}(?![0-9])", value) for i in ids)
    customer, courier, sender, recipient = (brute.to_long(f[k]) for k in ("customerId", "courierId", "fromId", "toId"))
    if customer is not None:
        return customer in ids
    return any(p in ids and p != courier for p in (sender, recipient))


@pytest.fixture
def stored(spark, odd_dir, tmp_path):
    target = str(tmp_path / "wh")
    made_up = [  # made-up payloads of customer 77
        '{"fromId":77,"courierId":5}', '{"fromId":77,"courierId":77}', '{"toId":"77","customerId":null}', '{"customerId":"x","toId":77}',
        '{"customerId":5,"toId":77}', '{"customerId":77,"orderId":77}', '{"customerId":77', "[177]", "[77]", "x-77", "77.", '{"fromId":77,"courierId":5} ',
    ]
    extra = spark.createDataFrame([(10**12 + i, v) for i, v in enumerate(made_up)], "event_seq long, value string")
    feed = tables.feed(spark, odd_dir)
    for part in range(2):
        warehouse.append(tables.messages(spark, odd_dir).where(f"orderId % 2 = {part}"), target, MESSAGES_TABLE, f"m{part}")
    warehouse.append(feed.unionByName(extra.withColumn("publish_time", F.lit(None).cast("timestamp"))), target, privacy.FEED_TABLE, "f")
    warehouse.append(tables.archive_lines(spark, odd_dir), target, privacy.ARCHIVE_TABLE, "a")
    return target


def test_only_the_chosen_customers_go(spark, stored, monkeypatch):
    ids = [10000113, 77, 77, 4]
    before = {t: warehouse.read(spark, stored, t).collect() for t in (MESSAGES_TABLE, privacy.FEED_TABLE, privacy.ARCHIVE_TABLE)}
    clean = lambda v: re.sub(r"\r\Z", "", re.sub("\\A\ufeff", "", v))
    tests = {
        MESSAGES_TABLE: lambda r: r.customerId in ids,
        privacy.FEED_TABLE: lambda r: _is_of(r.value, ids),
        privacy.ARCHIVE_TABLE: lambda r: _is_of(clean(r.value), ids),
    }
    want = {t: [r for r in rows if not tests[t](r)] for t, rows in before.items()}
    with monkeypatch.context() as stop:  # a stop after the first table
        stop.setattr(privacy, "_payload_is_of", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            privacy.erase_customers(spark, stored, ids)
    counts = {r.table_name: (r.n_removed, r.n_kept) for r in privacy.erase_customers(spark, stored, ids).collect()}
    for t, rows in want.items():
        assert Counter(map(str, warehouse.read(spark, stored, t).collect())) == Counter(map(str, rows)), t
        removed = len(before[t]) - len(rows)
        assert removed and counts[t] == (0 if t == MESSAGES_TABLE else removed, len(rows))
    again = privacy.erase_customers(spark, stored, ids).collect()
    assert all(r.n_removed == 0 for r in again) and len(again) == 3
    assert warehouse.replaced_folders(spark, stored, MESSAGES_TABLE)


def test_pseudonyms(spark, odd_dir, tmp_path):
    ids = ["orderId", *privacy.PEOPLE]
    copy = privacy.pseudonymized_copy(spark, odd_dir, str(tmp_path / "a"), "secret")
    assert copy.columns == MESSAGE_COLUMNS and all(dict(copy.dtypes)[c] == "string" for c in ids)
    orders = spark.read.parquet(str(tmp_path / "a" / ORDERS_TABLE))
    # The summary of the copy is that of the originals, so its order ids give the mapping back.
    original = summarize(tables.messages(spark, odd_dir), tables.orders(spark, odd_dir))
    same = lambda df: _multiset(df.drop("order_id"))
    assert same(summarize(copy, orders)) == same(original)
    everyone = [r[c] for r in copy.select(*privacy.PEOPLE).collect() for c in privacy.PEOPLE]
    real = [r[c] for r in tables.messages(spark, odd_dir).select(*privacy.PEOPLE).collect() for c in privacy.PEOPLE]
    assert sorted(Counter(everyone).values()) == sorted(Counter(real).values()) and None in everyone
    again = privacy.pseudonymized_copy(spark, odd_dir, str(tmp_path / "b"), "secret")
    other = privacy.pseudonymized_copy(spark, odd_dir, str(tmp_path / "c"), "another")
    assert _multiset(again) == _multiset(copy)
    assert not set(everyone) & {r[c] for r in other.select(*privacy.PEOPLE).collect() for c in privacy.PEOPLE} - {None}


def test_extreme_ids_keep_apart_and_the_key_stays_out_of_plans(spark, tmp_path, capsys):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), 10**15, 10**16, None]
    df = spark.createDataFrame([(i,) for i in ids], "orderId long")
    secret = privacy._replacer(spark, "secret", "order")
    replaced = df.select(secret("orderId"))
    values = [r.orderId for r in replaced.collect()]
    assert len(set(values)) == len(ids) and values[-1] is None
    replaced.explain("extended")
    key = privacy.hashlib.pbkdf2_hmac("sha256", b"secret", b"pseudonym/order", 200_000).hex()
    assert key not in capsys.readouterr().out.lower()
