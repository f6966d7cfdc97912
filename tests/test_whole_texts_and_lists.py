"""Only whole texts decode, counts miss no key, and long lists stay cheap."""

import time

from pyspark.sql import functions as F

from console import printed
from tidewater.functions.json_fields import field_as_int, strict_fields
from tidewater.operators.enrich import distinct_in_order, users_without_addresses
from tidewater.operators.monitoring import approx_distinct_daily
from tidewater.plans.orders import valid_order_json


def test_text_behind_an_object_is_not_an_object(spark):
    # Broken messages, made up for the test.
    good = ['{"user_id":"1"}', ' \n{"user_id":1}\n', '{"user_id":"1","x":{"user_id":2}}', '{"user_id":"}{"}', "{}"]
    bad = ['{"user_id":"1"} x }', '{"user_id":"1"}{"user_id":"1"}', '{"user_id":"1"},{"user_id":"1"}', "[1]", "", "{", "null",
           '{"user_id":"1"}],[{"a":1}', '[{"user_id":"1"}]', "{garbage}"]
    rows = strict_fields(spark.createDataFrame([(t,) for t in good + bad], "value string"), ["user_id"]).collect()
    assert [r.is_object for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r.user_id for r in rows[:5]] == ["1", "1", "1", "}{", None]
    assert all(r.user_id is None and r.message == t for r, t in zip(rows[len(good):], bad))


def test_a_number_ends_with_its_digits(spark):
    rows = spark.createDataFrame([("7",), ("7\n",)], "t string").select(field_as_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [7, None]


def test_an_empty_key_counts(spark):
    df = spark.sql("select timestamp'2026-03-02 10:00:00' as event_time, '' as user_id")
    assert approx_distinct_daily(df).first().users == 1


def test_order_json_holds_null_fields(spark):
    df = spark.sql("""select 't' topic, 0 partition, 0L offset, true valid, 'ORD-1' order_id, cast(null as string) customer_id,
                      cast(null as string) product_id, '1' quantity, '2' price, 'PAID' status, 'now' processed_time""")
    assert '"customer_id":null' in valid_order_json(df).first().value


def test_every_row_is_printed():
    out = printed("from tidewater.sinks.fanout import print_rows; print_rows(spark.range(50))")
    assert out.count('{"id":') == 50


def test_a_list_of_200_000_entries_takes_seconds(spark):
    entry = F.struct((F.col("id") % 100_000).alias("at"), F.lit(None).cast("string").alias("entity"))
    start = time.time()
    n = spark.range(200_000).agg(F.collect_list(entry).alias("l")).select(F.size(distinct_in_order(F.col("l"))).alias("n")).first().n
    assert n == 100_000 and time.time() - start < 30


def test_users_without_addresses(spark):
    rows = [("1", "user"), ("1", "address"), ("2", "user"), ("3", "address")]
    entity = F.expr("named_struct('entity_type','user','user_id',user_id,'address_id',null,'email',null,'name','n','street',null,"
                    "'city',null,'timestamp',null)")
    df = spark.createDataFrame(rows, "user_id string, route string").select(
        "*", entity.alias("entity"), F.current_timestamp().alias("event_time"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    assert [r.user_id for r in users_without_addresses(df).collect()] == ["2"]
