"""Value-level tests for the column functions. All invalid values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from edgeloom.errors import ConfigError
from edgeloom.functions.conversions import convert, is_full_match, parse
from edgeloom.functions.geo import is_coordinate, leaf_cell, parent_cell
from edgeloom.functions.json_records import decode_json
from edgeloom.functions.keys import (
    hashed_id,
    get_store_partition,
    get_reader_partitions,
    get_partition_reader,
)
from edgeloom.functions.literals import (
    escape,
    render_literal,
    literal_pattern,
    parse_literal,
    unescape,
)
from edgeloom.functions.property_types import validate_property_type
from edgeloom.functions.text import as_text
from edgeloom.kernels.murmur import murmur64
from edgeloom.kernels.sphere import leaf_cells
from tests import brute_force
from tests.compare import as_dict


@pytest.fixture
def apply(table):
    """Return a helper that evaluates ``func(column, data_type)`` over a list of values."""

    def evaluate(func, values, spark_type="string"):
        df = table(f"value {spark_type}", *[(value,) for value in values])
        return [
            row[0] for row in df.select(func(df.value, df.schema[0].dataType)).collect()
        ]

    return evaluate


@pytest.mark.parametrize(
    ("property_type", "valid", "invalid"),
    [
        (
            "int8",
            {"007": 7, "-128": -128, "-0": 0},
            ["128", "", "-", "+1", " 1", "1\n", "1.0", "1e2", "９", "1L"],
        ),
        (
            "int64",
            {"0" * 30 + "5": 5, str(-(2**63)): -(2**63)},
            [str(2**63), "0123aaa"],
        ),
        ("timestamp", {"1609502400": 1609502400}, ["2021-01-01T12:00:00"]),
        (
            "double",
            {"-12.01": -12.01, "3": 3.0},
            [".5", "5.", "1e3", "NaN", "1,5", "2d"],
        ),
        ("bool", {"TRUE": True, "fAlse": False}, ["1", "t", "yes", "true "]),
        (
            "date",
            {"2024-2-29": date(2024, 2, 29)},
            ["2023-02-29", "1990-07", "90-07-04", "0000-01-01", "1990-7-4 "],
        ),
        (
            "time",
            {"9:5:0": "09:05:00.000000", "23:59:59:250": "23:59:59.000250"},
            ["24:00:00", "9:30", "1:2:3.5"],
        ),
        (
            "datetime",
            {
                "2021-1-1T12:0:0": datetime(2021, 1, 1, 12),
                "2021-03-28 02:30:00:7": datetime(2021, 3, 28, 2, 30, 0, 7),
            },
            [
                "2021-01-01",
                "2021-02-30T00:00:00",
                "2021-01-01T12:00:00Z",
                "2021-01-01  12:00:00",
                "2021-1-1T1:1:60",
            ],
        ),
        ("fixed_string(4)", {"": "", "abcd": "abcd", "éé": "éé"}, ["abcde", "ééa"]),
    ],
)
def test_parse_requires_exact_format(apply, property_type, valid, invalid):
    actual = apply(lambda text, _: parse(text, property_type), [*valid, *invalid, None])
    assert actual == [*valid.values(), *[None] * (len(invalid) + 1)]


@pytest.mark.parametrize(
    ("spark_type", "property_type", "expected"),
    [
        ("bigint", "int8", {5: 5, 300: None}),
        ("double", "int32", {2.0: 2, 2.5: None, float("inf"): None}),
        ("decimal(5,2)", "double", {Decimal("1.25"): 1.25}),
        ("boolean", "int64", {True: None}),
        ("boolean", "string", {True: "true"}),
        ("timestamp_ntz", "date", {datetime(2021, 1, 1, 23): date(2021, 1, 1)}),
        ("timestamp_ntz", "timestamp", {datetime(2021, 1, 1, 12): 1609502400}),
    ],
)
def test_convert_casts_safely_or_returns_null(
    apply, spark_type, property_type, expected
):
    assert apply(
        lambda value, dtype: convert(value, dtype, property_type), expected, spark_type
    ) == [*expected.values()]


def test_rejects_unknown_property_types():
    assert validate_property_type("FIXED_STRING(8)") == "fixed_string(8)"
    with pytest.raises(ConfigError, match="decimal"):
        validate_property_type("decimal")


@pytest.mark.parametrize(
    ("spark_type", "expected"),
    [
        ("double", [(2.0, "2.0"), (1.5e7, "1.5E7"), (0.0005, "5.0E-4")]),
        ("double", [(2e23, "2.0E23"), (-1e-5 / 3, "-3.3333333333333337E-6")]),
        ("array<string>", [(["a", None], "[a, null]"), ([], "[]"), (None, None)]),
        (
            "struct<app:string,build:int>",
            [({"app": "a", "build": None}, "{app=a, build=null}"), (None, None)],
        ),
        ("map<string,array<int>>", [([("k", [1, 2])], "{k=[1, 2]}")]),
        ("binary", [("é".encode(), "é"), (b"a\xffb", "a\ufffdb")]),
        (
            "timestamp_ntz",
            [
                (datetime(2025, 3, 1, 10, 0), "2025-03-01T10:00"),
                (datetime(2025, 3, 1, 10, 0, 30), "2025-03-01T10:00:30"),
                (datetime(2025, 3, 1, 10, 0, 0, 250000), "2025-03-01T10:00:00.250"),
                (datetime(2025, 3, 1, 10, 0, 0, 250), "2025-03-01T10:00:00.000250"),
            ],
        ),
    ],
)
def test_formats_values_as_text(apply, spark_type, expected):
    assert apply(as_text, [value for value, _ in expected], spark_type) == [
        text for _, text in expected
    ]


def test_escape_unescape_round_trip(apply):
    assert apply(lambda text, _: escape(text), ["a\\t\t\n\"'\r\bé"]) == [
        r"a\\t\t\n\"\'\r\bé"
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("\\tnrb\"'\t\n\r\b, ", k=rng.randrange(12)))
        for _ in range(500)
    ]
    assert apply(lambda text, _: unescape(escape(text)), texts) == texts


@pytest.mark.parametrize(
    ("spark_type", "property_type", "value", "text"),
    [
        ("string", "string", 'Bo"b', r'"Bo\"b"'),
        ("string", "string", "null", '"null"'),
        ("string", "string", "\n" * 50_000, '"' + r"\n" * 50_000 + '"'),
        ("tinyint", "int8", -12, "-12"),
        ("double", "double", 1.2e-7, "1.2E-7"),
        ("boolean", "bool", True, "true"),
        ("date", "date", date(2021, 1, 1), 'date("2021-01-01")'),
        (
            "timestamp_ntz",
            "datetime",
            datetime(2021, 1, 1, 12, 0, 0, 50),
            'datetime("2021-01-01T12:00:00.000050")',
        ),
        ("string", "time", "12:00:00.000250", 'time("12:00:00.000250")'),
        ("bigint", "timestamp", 1609502400, "1609502400"),
    ],
    ids=lambda value: repr(value)[:20],
)
def test_literals_round_trip(apply, spark_type, property_type, value, text):
    assert apply(
        lambda column, dtype: render_literal(column, dtype, property_type),
        [value, None],
        spark_type,
    ) == [text, "null"]
    assert apply(
        lambda column, _: is_full_match(column, literal_pattern(property_type)), [text]
    ) == [True]
    assert apply(
        lambda column, _: parse_literal(column, property_type), [text, "null"]
    ) == [value, None]


def test_non_numeric_timestamp_renders_as_function_call(apply):
    [text] = apply(
        lambda column, dtype: render_literal(column, dtype, "timestamp"),
        ["2021-01-01T12:00:00"],
    )
    assert text == 'timestamp("2021-01-01T12:00:00")'
    assert apply(lambda column, _: parse_literal(column, "timestamp"), [text]) == [
        1609502400
    ]


def test_decode_json_requires_single_well_formed_object(table):
    valid = {
        ' {"id": 9007199254740993, "x": [1]} ': "9007199254740993",
        '{"id": "7"}': "7",
    }
    valid |= {'{"ID": 1}': None, "{}": None}
    invalid = [
        None,
        "",
        "null",
        "7",
        '{"id": 1',
        '[{"id": 1}]',
        '{"id": 1} x',
        '{"id": 1}]',
        "{'id': 1}",
        '{"id": 01}',
    ]
    invalid += [
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"_seal": "1"}',
        '{"id": 1,}',
        '{"id": NaN}',
        '{"id": 1, "x": [1}',
    ]
    decoded_df = decode_json(
        table("payload string", *[(text,) for text in [*valid, *invalid]]),
        "payload",
        ["id"],
    )
    expected = {text: (value, None) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid, (None, "malformed_record"))
    assert as_dict(decoded_df) == expected


def test_decode_json_preserves_number_formatting(table):
    literals = [
        "1.50",
        "0.0005",
        "12345678901234567890.5",
        "-1e+999",
        "-0",
        "-0.0",
        "7",
        '{"a":1.5}',
    ]
    payloads = {
        f'{{"x": "\\"a: 1.0", "y": [2.50], "note" : {number} }}': number
        for number in literals
    }
    invalid = ['{"note": 01.5}', "{1.5: 2.5}"]
    decoded_df = decode_json(
        table("payload string", *zip([*payloads, *invalid])), "payload", ["note"]
    )
    assert as_dict(decoded_df.filter("_reason IS NULL").drop("_reason")) == payloads


def test_scientific_notation_is_opt_in_and_range_checked(apply):
    texts = ["1.0E-4", "-2e+3", "7", "1e39", "1e", "e5", "1.e5", "Infinity"]
    assert apply(lambda text, _: parse(text, "double", exponents=True), texts) == [
        1e-4,
        -2000,
        7,
        1e39,
        *[None] * 4,
    ]
    assert apply(lambda text, _: parse(text, "float", exponents=True), texts)[1:] == [
        -2000,
        7,
        *[None] * 5,
    ]
    assert apply(lambda text, _: parse(text, "double"), texts) == [
        None,
        None,
        7,
        *[None] * 5,
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.binary(max_size=40)), st.integers(0, 3))
def test_vectorized_murmur64_matches_reference(keys, offset):
    actual = murmur64(pa.array(keys, pa.binary())[offset:]).to_pylist()
    assert actual == [
        None if key is None else brute_force.murmur64(key) for key in keys[offset:]
    ]


def test_string_keys_are_hashed_as_utf8_bytes(apply):
    expected = [
        -8286773200217731421,
        brute_force.murmur64(b""),
        brute_force.murmur64("Ünï".encode()),
        None,
    ]
    assert apply(lambda key, _: hashed_id(key), ["1", "", "Ünï", None]) == expected


def test_store_partition_assignment(apply):
    ids = [1, 2, 3, 9, 10, 11, 12, -1, -2, -3]
    assert apply(lambda vid, _: get_store_partition(vid, 10), ids, "bigint") == [
        2,
        3,
        4,
        10,
        1,
        2,
        3,
        6,
        5,
        4,
    ]
    assert apply(
        lambda vid, _: get_store_partition(vid, 10, "string"), map(str, ids)
    ) == [6, 1, 4, 5, 4, 9, 4, 1, 6, 1]
    boundary_ids = [-(2**63), 2**63 - 1, 0]
    assert apply(
        lambda vid, _: get_store_partition(vid, 7), boundary_ids, "bigint"
    ) == [vid % 2**64 % 7 + 1 for vid in boundary_ids]


def test_partitions_are_assigned_to_readers_round_robin(apply):
    assert [get_reader_partitions(reader, 3, 7) for reader in (1, 2, 3)] == [
        [1, 4, 7],
        [2, 5],
        [3, 6],
    ]
    assert apply(
        lambda part_id, _: get_partition_reader(part_id, 3), range(1, 8), "int"
    ) == [1, 2, 3, 1, 2, 3, 1]


def test_s2_cell_ids_match_published_values(table):
    expected = {
        (49.703498679, 11.770681595): (
            0x47A1CBD595522B39,
            0x47A1CBD595000000,
            0x47A1CB0000000000,
        ),
        (55.685376759, 12.588490937): (
            0x46525318B63BE0F9,
            0x46525318B7000000,
            0x4652530000000000,
        ),
        (45.486546517, -93.449700022): (
            0x52B30B71698E729D,
            0x52B30B7169000000,
            0x52B30B0000000000,
        ),
        (0.0, 0.0): (0x1000000000000001, 0x1000000001000000, 0x1000010000000000),
        (None, 0.0): (None, None, None),
    }
    points_df = table("lat double, lng double", *expected)
    leaf = leaf_cell(points_df.lat, points_df.lng)
    assert (
        as_dict(
            points_df.select("*", leaf, parent_cell(leaf, 18), parent_cell(leaf, 10)),
            keys=2,
        )
        == expected
    )


def test_s2_cell_ids_match_reference_on_all_faces_and_boundaries():
    rng = random.Random(2)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2000)]
    points += [
        (float(lat), float(lng))
        for lat in range(-90, 91, 45)
        for lng in range(-180, 181, 45)
    ]
    actual = leaf_cells(*map(pa.array, zip(*points))).to_pylist()
    assert actual == [brute_force.s2_cell_id(lat, lng, 30) for lat, lng in points]


def test_coordinates_must_be_in_valid_range(apply):
    actual = apply(
        lambda lat, _: is_coordinate(lat, lit(180.0)),
        [-90.0, 90.5, float("nan"), None],
        "double",
    )
    assert actual == [True, False, False, False]
