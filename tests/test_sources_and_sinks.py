"""Tests for reading and writing files, tables, cells and messages. Credentials and malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, substring, upper

from edgeloom.errors import ConfigError
from edgeloom.model import EDGE_TYPE, LabelSchema
from edgeloom.runtime.files import join_path
from edgeloom.sinks.batches import deliver_batches
from edgeloom.sinks.bulk import export_sorted
from edgeloom.sinks.error_folder import ErrorFolder
from edgeloom.sinks.files import write_csv, write_delimited
from edgeloom.sources import read_source
from edgeloom.sources.cells import pivot_cells
from edgeloom.sources.edge_text import parse_edge_lines
from edgeloom.sources.streams import decode_kafka_messages, decode_pulsar_messages
from edgeloom.sources.tables import find_latest_partition
from tests.compare import as_dict, rows


def test_join_path_uses_single_slash():
    assert (
        join_path("/results/", "pagerank")
        == join_path("/results", "pagerank")
        == "/results/pagerank"
    )


def test_csv_round_trip_preserves_nulls_and_special_characters(table, tmp_path):
    texts = [None, "", " ", " padded ", "null", 'a"b', '"', "a,b", "back\\slash\\"]
    texts += ["a\nb", "a\rb", "a\r\nb", "#x", "\0", "é\b"]
    input_df = table(
        "text string, n int", *[(text, n) for n, text in enumerate(texts)]
    ).coalesce(1)
    assert rows(write_csv(input_df, str(tmp_path / "out"))) == rows(input_df)


def test_write_delimited_preserves_64_bit_values_and_does_not_overwrite(
    table, tmp_path
):
    input_df = table("id bigint, score double", (2**63 - 1, 0.1), (-(2**63), None))
    assert rows(write_delimited(input_df, str(tmp_path / "out"), "|")) == rows(input_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(input_df, str(tmp_path / "out"))


def test_csv_distinguishes_empty_string_from_null_and_can_disable_quoting(
    spark, text_file
):
    input_dir = text_file("in/a.csv", "x;y", '"";', '"a;b";c')
    assert rows(
        read_source(
            spark, {"type": "CSV", "path": input_dir, "delimiter": ";", "header": True}
        )
    ) == [
        ("", None),
        ("a;b", "c"),
    ]
    raw_df = read_source(
        spark,
        {
            "type": "csv",
            "path": input_dir,
            "delimiter": ";",
            "quote": "",
            "fields": ["first"],
        },
    )
    assert as_dict(raw_df) == {'"";': '""', '"a;b";c': '"a', "x;y": "x"}


def test_csv_fields_are_resolved_by_header_name(spark, text_file):
    source = {
        "type": "csv",
        "path": text_file("in/a.csv", "City,extra,name", "Oslo,x,Ann"),
        "header": True,
    }
    records = read_source(spark, {**source, "fields": ["name", "city"]}, positions=True)
    assert rows(records.drop("_position")) == [("Ann", "Oslo")]
    with pytest.raises(ConfigError, match="no column age"):
        read_source(spark, {**source, "fields": ["age"]})
    text_file("in/b.csv", "name,extra,City", "Bob,y,Rome")
    with pytest.raises(Exception, match="header does not conform"):
        rows(read_source(spark, source))


@pytest.mark.parametrize(
    "typing", [{"schema": "id bigint, age tinyint"}, {}], ids=["declared", "inferred"]
)
def test_typed_json_reports_all_malformed_lines(spark, text_file, typing):
    bad_lines = [
        '{"id": 4, "ag',
        "7",
        *(['{"id": 1, "age": "abc"}', '{"id": 3, "age": 300}'] if typing else []),
    ]
    input_dir = text_file(
        "in/a.json",
        '{"id": 1, "age": 30}',
        '{"age": 30, "id": 1}',
        " ",
        '{"id": 2}',
        *bad_lines,
    )
    source = {
        "type": "json",
        "path": input_dir,
        "where": "age > 0",
        "distinct_on": ["id"],
        **typing,
    }
    records = read_source(spark, source, positions=True)
    assert rows(records.filter("_reason IS NULL").select("id", "age")) == [(1, 30)]
    assert {
        row["_line"] for row in records.filter("_reason IS NOT NULL").collect()
    } == set(bad_lines)


def test_text_source_supports_custom_parser(spark, text_file):
    source = {
        "type": "text",
        "path": text_file("in/a.txt", "1 => a", "", "2 => b"),
        "fields": {"id": "split_part(line, ' => ', 1)"},
        "parse": lambda lines: lines.withColumn(
            "name", upper(substring("line", -1, 1))
        ),
        "where": "id != '1'",
    }
    assert rows(read_source(spark, source, positions=True).select("id", "name")) == [
        ("2", "B")
    ]


def test_parse_edge_lines_reports_status_per_line(table):
    lines = table(
        "line string",
        *zip(["1|2|x|0.5|y", "1|2|x|-1", "1|2|3", "1|b|x|1", "1|2|x|", "", " "]),
    )
    parsed_df = parse_edge_lines(
        lines, separator="|", weight_position=3, keep=col("weight") > 0
    )
    assert as_dict(parsed_df.select("line", "status", "weight")) == {
        "1|2|x|0.5|y": ("ok", 0.5),
        "1|2|x|-1": ("filtered", None),
        "1|2|3": ("too_few_fields", None),
        "1|b|x|1": ("bad_id", None),
        "1|2|x|": ("bad_weight", None),
        " ": ("too_few_fields", None),
    }
    assert rows(
        parse_edge_lines(table("line string", ("1,2",))).select("src", "dst", "weight")
    ) == [(1, 2, 1.0)]


def test_pivot_cells_uses_latest_version_of_exact_qualifier(table):
    cells = table(
        "row_key string, col_family string, qualifier string, version_ms bigint, cell_value string",
        ("a", "info", "model", 1, "old"),
        ("a", "info", "model", 2, ""),
        ("a", "info", "Model", 3, "other qualifier"),
        ("a", "meta", "os", 4, "other family"),
        ("b", "info", "boots", 1, "not asked for"),
    )
    assert rows(pivot_cells(cells, "info", ["ROWKEY", "model", "os"])) == [
        ("a", "", None)
    ]


def test_sql_over_named_sources_does_not_leak_temp_views(spark, table):
    source = {
        "type": "sql",
        "named": {"numbers": {"type": "dataframe", "rows": table("n int", (1,), (2,))}},
        "sql": "WITH total AS (SELECT sum(n) AS n FROM numbers) SELECT n, '{n}' FROM total; ",
    }
    assert rows(read_source(spark, source)) == [(3, "{n}")]
    assert not spark.catalog.tableExists("numbers")


def test_table_source_reads_only_requested_partition(spark, table, tmp_path):
    path = str(tmp_path / "sales")
    table(
        "n int, day string", (1, "2025-03-01"), (2, "2025-03-02"), (3, None)
    ).write.partitionBy("day").orc(path)
    partition = {"day": find_latest_partition(spark, path, "day")}
    source = {
        "type": "table",
        "name": "sales",
        "format": "orc",
        "path": path,
        "partition": partition,
    }
    records = read_source(spark, {**source, "sql": "SELECT n * 10 FROM sales"})
    assert rows(records) == [(20,)]
    assert all("day=2025-03-02" in uri for uri in records.inputFiles())


@pytest.mark.parametrize(
    "values", [["9", "10"], ["-10", "-9"], ["0.25", "0.5"], ["2025-9-30", "2025-10-1"]]
)
def test_partition_values_are_compared_numerically(spark, tmp_path, values):
    for value in values:
        (tmp_path / f"day={value}").mkdir()
    assert find_latest_partition(spark, str(tmp_path), "day") == values[-1]
    with pytest.raises(ConfigError, match="no partitions by hour"):
        find_latest_partition(spark, str(tmp_path), "hour")


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(spark, table, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name}"
    numbers = table("N bigint", *zip([None, -5, 0, 0, 7, 2**40]))
    numbers.write.jdbc(f"{url};create=true", "numbers")
    jdbc_df = read_source(
        spark,
        {"type": "jdbc", "url": url, "query": "SELECT n FROM numbers", "split_by": "n"},
    )
    assert jdbc_df.rdd.getNumPartitions() == 8
    assert rows(jdbc_df) == rows(numbers)
    count_source = {
        "type": "mysql",
        "url": url,
        "table": "numbers",
        "sql": "SELECT count(n) FROM numbers",
    }
    assert rows(read_source(spark, count_source)) == [(5,)]


def test_kafka_and_pulsar_messages_decode_to_same_columns(table):
    publish_time = datetime(2025, 3, 1)
    payload = b'{"id": 7}'
    schema = "value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    kafka_df = table(schema, (payload, "t", 2, 9, publish_time))
    schema = (
        "value binary, __topic string, __messageId binary, __publishTime timestamp_ntz"
    )
    pulsar_df = table(schema, (payload, "t", b"\t", publish_time))
    assert rows(decode_kafka_messages(kafka_df, ["id"])) == [
        ("t", 2, 9, publish_time, '{"id": 7}', "7", None)
    ]
    assert rows(decode_pulsar_messages(pulsar_df, ["id"])) == [
        ("t", 0, "09", publish_time, '{"id": 7}', "7", None)
    ]


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({"type": "excel"}, "unknown source"),
        ({"type": "csv"}, "needs the setting path"),
        ({"type": "csv", "path": "x", "seperator": ";"}, "no setting seperator"),
        ({"type": "jdbc", "table": "t"}, "needs the setting url"),
        ({"type": "jdbc", "url": "jdbc:x"}, "one of table and query"),
        (
            {"type": "jdbc", "url": "jdbc:x", "table": "t", "user": "made-up"},
            "both user and password",
        ),
        ({"type": "kafka", "servers": "s", "fields": ["id"]}, "exactly one of topic"),
        (
            {
                "type": "pulsar",
                "service_url": "s",
                "admin_url": "a",
                "fields": [],
                "topic": "a",
                "topics": ["b"],
            },
            "exactly one of topic",
        ),
    ],
)
def test_invalid_source_config_is_rejected(spark, source, message):
    with pytest.raises(ConfigError, match=message):
        read_source(spark, source)


def test_bulk_export_is_sorted_within_partitions(spark, table, tmp_path):
    label_schema = LabelSchema(EDGE_TYPE, "paid", {})
    input_schema = "src bigint, dst bigint, edge_rank bigint"
    edges = [
        (src, dst, rank) for src in (5, -1, 2) for dst in (2, -7) for rank in (1, 0)
    ]
    export_sorted(table(input_schema, *edges), label_schema, 3, str(tmp_path / "bulk"))
    actual = []
    for file in (tmp_path / "bulk").glob("part_id=*/*.parquet"):
        keys = [tuple(row) for row in spark.read.parquet(str(file)).collect()]
        assert keys == sorted(keys)
        assert {f"part_id={vid % 2**64 % 3 + 1}" for vid, *_ in keys} == {
            file.parent.name
        }
        actual += keys
    expected = [
        key
        for src, dst, rank in edges
        for key in ((src, 1, rank, dst), (dst, -1, rank, src))
    ]
    assert sorted(actual) == sorted(expected)
    export_sorted(table(input_schema), label_schema, 3, str(tmp_path / "empty"))
    assert rows(spark.read.parquet(str(tmp_path / "empty")).select("part_id")) == []


def test_only_rejected_rows_in_failed_batches_are_dead_lettered(spark, tmp_path):
    def write_batch(batch, token):
        ids = batch["id"].to_pylist()
        assert len(ids) <= 10
        if {3, 4, 24} & set(ids):
            return False
        (tmp_path / f"{token}.taken").write_text(" ".join(map(str, ids)))
        return True

    delivery = deliver_batches(spark.range(25), ["id"], write_batch, batch=10)
    accepted_ids = [
        int(n) for file in tmp_path.glob("*.taken") for n in file.read_text().split()
    ]
    assert sorted(accepted_ids) == sorted(set(range(25)) - {3, 4, 24})
    assert (delivery.succeeded_batches, delivery.failed_batches) == (1, 2)
    error_folder = ErrorFolder(spark, str(tmp_path), "numbers")
    for _ in range(2):
        assert error_folder.quarantine(delivery.flagged, run="once").rejected == 3
    assert rows(error_folder.read().select("id", "batch_no")) == [
        (24, 2),
        (3, 0),
        (4, 0),
    ]
