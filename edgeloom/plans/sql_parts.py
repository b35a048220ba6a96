"""Shared DuckDB SQL fragments for the queries that compute each job's expected results."""

from __future__ import annotations


def integer(expr: str, width: str = "BIGINT") -> str:
    """Build SQL that parses a string as an integer, yielding null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {width}) END)"


def decimal(expr: str, precision: str = "DOUBLE") -> str:
    """Build SQL that parses a string as a decimal number, yielding null if it is invalid."""
    return rf"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({expr} AS {precision}) END)"


def date(expr: str) -> str:
    """Build SQL that parses a string as a date, yielding null if it is invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END)"


def null_or_convertible(expr: str, cast_expr: str) -> str:
    """Build a predicate that checks whether an optional field is null or casts successfully."""
    return f"({expr} IS NULL OR {cast_expr} IS NOT NULL)"


def partition(vertex_id: str) -> str:
    """Build SQL that maps an integer id to one of ten store partitions."""
    return (
        f"CAST((CAST({vertex_id} AS HUGEINT) + {2**64}) % {2**64} % 10 + 1 AS INTEGER)"
    )


def literal(expr: str) -> str:
    """Build SQL that casts a value to a string, rendering null as 'null'."""
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


def string_literal(expr: str) -> str:
    """Build SQL that escapes and quotes a string, rendering null as 'null'."""
    for char_code, escape_char in (
        (92, "\\"),
        (9, "t"),
        (10, "n"),
        (34, '"'),
        (39, "''"),
        (13, "r"),
        (8, "b"),
    ):
        expr = f"replace({expr}, chr({char_code}), '\\{escape_char}')"
    return literal(f"""'"' || {expr} || '"'""")


def latest(key: str, order: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key by the comma-separated `order` columns."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order.replace(',', ' DESC,')} DESC) = 1"


PAYMENTS = """
    SELECT DISTINCT transfer_id, payer AS src, payee AS dst, amount_cents, sent_at
    FROM transfers WHERE payer IS NOT NULL AND payee IS NOT NULL"""

FRIENDSHIPS = "SELECT src, dst FROM friend"

FOLLOW_LINES = f"""
    SELECT * FROM (
        SELECT line_no, {integer("parts[1]")} AS src, {integer("parts[2]")} AS dst, parts[3] AS third
        FROM (SELECT line_no, string_split(line_text, ',') AS parts FROM edge_lines))
    WHERE src IS NOT NULL AND dst IS NOT NULL"""

LATEST_PERSON_ROWS = f"""
    SELECT {integer("id")} AS vid, full_name, {integer("r.age", "TINYINT")} AS age, city FROM person_rows r
    WHERE vid IS NOT NULL AND {null_or_convertible("r.age", integer("r.age", "TINYINT"))}
    {latest("vid", "row_no")}"""


def graph(edges_sql: str) -> str:
    """Build CTEs `edges`, `vertices(id)`, bidirectional `arcs(id, other)` and `links` (distinct, no self-loops)."""
    return f"""
    edges AS MATERIALIZED ({edges_sql}),
    arcs AS MATERIALIZED (SELECT src AS id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
    vertices AS MATERIALIZED (SELECT DISTINCT id FROM arcs),
    links AS MATERIALIZED (SELECT DISTINCT id, other FROM arcs WHERE id <> other)"""


def chain_ctes(name: str, initial_sql: str, step_sql: str, steps: int) -> str:
    """Build CTEs `<name>0` to `<name><steps>`, aliasing the last as `name`; `step_sql` reads from `previous`."""
    queries = [
        initial_sql,
        *(step_sql.replace("previous", f"{name}{i}") for i in range(steps)),
    ]
    ctes = ", ".join(
        f"{name}{i} AS MATERIALIZED ({query})" for i, query in enumerate(queries)
    )
    return f"{ctes}, {name} AS (SELECT * FROM {name}{steps})"


DEGREES = """
    degrees AS (
        SELECT id, count(*) AS degree,
            count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree
        FROM (SELECT src AS id, false AS incoming FROM edges UNION ALL SELECT dst, true FROM edges) GROUP BY id)"""

TRIANGLES = """
    corners AS (
        SELECT unnest([a.id, b.id, b.other]) AS id
        FROM links a JOIN links b ON b.id = a.other JOIN links c ON c.id = a.id AND c.other = b.other
        WHERE a.id < a.other AND b.id < b.other),
    triangles AS (
        SELECT v.id, count(c.id) AS triangles FROM vertices v LEFT JOIN corners c ON c.id = v.id GROUP BY v.id)"""

COMPONENTS = """
    components(id, component) USING KEY (id) AS (
        SELECT id, id FROM vertices
        UNION ALL
        SELECT l.other, min(c.component)
        FROM components c JOIN links l ON l.id = c.id JOIN recurring.components known ON known.id = l.other
        WHERE c.component < known.component GROUP BY l.other)"""

STRONG_COMPONENTS = """
    pairs AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
    onward(origin, id) AS (
        SELECT id, id FROM vertices UNION SELECT origin, dst FROM onward JOIN pairs ON src = id WHERE dst > origin),
    backward(origin, id) AS (
        SELECT id, id FROM vertices UNION SELECT origin, src FROM backward JOIN pairs ON dst = id WHERE src > origin),
    strong AS (SELECT id, min(origin) AS component FROM onward JOIN backward USING (origin, id) GROUP BY id)"""

LANDMARK_DISTANCES = """
    landmarks AS (SELECT dst AS id FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 2),
    distances(id, landmark, distance) USING KEY (id, landmark) AS (
        SELECT id, id, 0::DOUBLE FROM landmarks
        UNION ALL
        SELECT e.src, d.landmark, min(d.distance + e.weight)
        FROM distances d JOIN edges e ON e.dst = d.id
        LEFT JOIN recurring.distances known ON known.id = e.src AND known.landmark = d.landmark
        WHERE known.id IS NULL OR d.distance + e.weight < known.distance GROUP BY e.src, d.landmark)"""


def pagerank(edges_sql: str, weight: str = "1") -> str:
    """Build the `graph` CTEs plus `pagerank(id, pagerank)`, the ranks after ten iterations."""
    step_sql = """
        SELECT id, 0.15 + 0.85 * coalesce(inflow, 0) AS rank FROM vertices LEFT JOIN (
            SELECT dst AS id, sum(share * rank) AS inflow
            FROM shares JOIN previous ON id = src GROUP BY dst) USING (id)"""
    return f"""{graph(edges_sql)},
    shares AS MATERIALIZED (
        SELECT src, dst, {weight} / sum({weight}::DOUBLE) OVER (PARTITION BY src) AS share FROM edges),
    {chain_ctes("ranks", "SELECT id, 1::DOUBLE AS rank FROM vertices", step_sql, 10)},
    pagerank AS (SELECT id, rank / avg(rank) OVER () AS pagerank FROM ranks)"""


def propagated_labels(iterations: int) -> str:
    """Build the CTE `votes(id, label)`, the result of `iterations` rounds of label propagation."""
    step_sql = """
        SELECT a.other AS id, p.label FROM arcs a JOIN previous p ON p.id = a.id GROUP BY a.other, p.label
        QUALIFY row_number() OVER (PARTITION BY a.other ORDER BY count(*) DESC, p.label) = 1"""
    return chain_ctes(
        "votes", "SELECT id, id AS label FROM vertices", step_sql, iterations
    )


def key_hashes(keys_sql: str) -> str:
    """Build the CTE `hashes(key, id)` of signed MurmurHash64A values; `keys_sql` must return distinct `key` strings."""

    def multiply(expr: str) -> str:
        return (
            f"({expr}::UHUGEINT * {0xC6A4A7935BD1E995}::UHUGEINT % {2**64}::UHUGEINT)"
        )

    def xor_shift(expr: str) -> str:
        return f"xor({expr}, {expr} >> 47::UHUGEINT)"

    return f"""
    keys AS (SELECT key, xor({0xC70F6907}::UHUGEINT, {multiply("strlen(key)")}) AS start FROM ({keys_sql})),
    words AS (
        SELECT key, place // 8 AS number, count(*) AS bytes,
            sum(('0x' || substr(hex(key), 2 * place + 1, 2))::INTEGER::HUGEINT << (8 * (place % 8)))::UHUGEINT AS word
        FROM (SELECT key, unnest(range(strlen(key))) AS place FROM keys) GROUP BY ALL),
    mixed AS (
        SELECT key, list(CASE WHEN bytes = 8 THEN {multiply(xor_shift(multiply("word")))} ELSE word END ORDER BY number) AS words
        FROM words GROUP BY key),
    absorbed AS (
        SELECT key, list_reduce(list_prepend(start, words), lambda h, w: {multiply("xor(h, w)")}) AS state
        FROM keys LEFT JOIN mixed USING (key)),
    hashes AS (
        SELECT key, (({xor_shift(multiply(xor_shift("state")))}::HUGEINT + {2**63}) % {2**64} - {2**63})::BIGINT AS id
        FROM absorbed)"""


def latest_cells(family: str, *qualifiers: str) -> str:
    """Build a query that pivots a column family to one row per row key, with each qualifier's latest value."""
    latest_values = ", ".join(
        f"arg_max(cell_value, version_ms) FILTER (qualifier = '{q}') AS {q}"
        for q in qualifiers
    )
    return f"""
    SELECT row_key, {latest_values} FROM wide_cells
    WHERE col_family = '{family}' AND qualifier IN {list(qualifiers)} GROUP BY row_key"""
