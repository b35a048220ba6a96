"""Render label rows as graph server INSERT, UPDATE and DELETE statements, and parse them back."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from edgeloom.functions.columns import field, quote_name, with_columns_evaluated_once
from edgeloom.functions.conversions import INTEGER
from edgeloom.functions.literals import (
    STRING_LITERAL,
    render_literal,
    literal_pattern,
    parse_literal,
)
from edgeloom.functions.text import wrap_text
from edgeloom.model import (
    ORDER,
    PART_ID,
    RANK,
    REASON,
    TAG,
    WRITE_MODES,
    LabelSchema,
    validate_key_policy,
)
from edgeloom.operators.numbering import BATCH_NO, ROW_NO
from edgeloom.runtime.settings import validate_choice

# Separator between the entries of a statement, by write mode.
_SEPARATORS = {"insert": ", ", "update": ";", "delete": ","}
# Matches one literal, up to the next unquoted comma. Assumes the list is well formed.
_VALUE = rf'((?:{STRING_LITERAL}|[^",]++)++)'
_NAME = "(?:`[^`]*+`)++"
_LISTED_VALUE = f"(?:, )?{_VALUE}"
_ASSIGNED_VALUE = f"{_NAME}={_VALUE}"

STATEMENT = "_statement"


class StatementFormat:
    """Statement format for one label and write mode. An example of each mode:

        INSERT VERTEX `person`(`name`,`age`) VALUES 41: ("Ann", 30), 51: (null, 7)
        UPDATE EDGE ON `friend` 41->63@0 SET `closeness`=7,`note`="school"
        DELETE EDGE `friend` 41->63@0,51->-7@2

    `policies` maps key columns to hash or uuid; the server then derives the id from the key.
    """

    def __init__(
        self,
        schema: LabelSchema,
        mode: str = "insert",
        policies: Mapping[str, str] | None = None,
    ):
        self.schema = schema
        self.mode = validate_choice("write mode", mode, WRITE_MODES)
        self.policies = {
            name: validate_key_policy(policy, schema.id_type)
            for name, policy in (policies or {}).items()
        }
        self._noun = "VERTEX" if schema.kind == TAG else "EDGE"
        self.types = schema.columns | dict.fromkeys(self.policies, "string")

    @property
    def head(self) -> str:
        """The statement prefix before the first entry."""
        label = quote_name(self.schema.name)
        if self.mode == "insert":
            return f"INSERT {self._noun} {label}({','.join(map(quote_name, self.schema.properties))}) VALUES "
        if self.mode == "delete":
            return (
                "DELETE VERTEX " if self.schema.kind == TAG else f"DELETE EDGE {label} "
            )
        return ""

    @property
    def opening(self) -> str:
        """The statement prefix before the first key."""
        return self.head or f"UPDATE {self._noun} ON {quote_name(self.schema.name)} "

    def entry(self, df: DataFrame) -> Column:
        """Render each row as a statement entry. For updates, each entry is a complete statement."""

        def render_field(name: str) -> Column:
            value = render_literal(
                field(name), df.schema[name].dataType, self.types[name]
            )
            return (
                wrap_text(f"{self.policies[name]}(", value, ")")
                if name in self.policies
                else value
            )

        is_tag = self.schema.kind == TAG
        key = (
            render_field("vid")
            if is_tag
            else concat(
                render_field("src"),
                wrap_text("->", render_field("dst"), "@"),
                render_field(RANK),
            )
        )
        if self.mode == "insert":
            return concat(
                key,
                wrap_text(
                    ": (",
                    concat_ws(", ", *map(render_field, self.schema.properties)),
                    ")",
                ),
            )
        if self.mode == "update":
            assignments = [
                concat(lit(f"{quote_name(name)}="), render_field(name))
                for name in self.schema.properties
            ]
            return concat(
                wrap_text(self.opening, key, " SET "), concat_ws(",", *assignments)
            )
        return key

    def render(self, batched_df: DataFrame) -> DataFrame:
        """Render the output of `assign_batches` as one `([part_id,] batch_no, row_count, stmt_text)` row per batch."""
        batch_cols = [
            name for name in (PART_ID, BATCH_NO) if name in batched_df.columns
        ]
        entries_df = batched_df.select(
            *batch_cols,
            struct(ROW_NO, self.entry(batched_df).alias("text")).alias("entry"),
        )
        sorted_entries = sort_array(collect_list("entry"))["text"]
        statement = concat(
            lit(self.head), array_join(sorted_entries, _SEPARATORS[self.mode])
        )
        return entries_df.groupBy(*batch_cols).agg(
            count("*").cast("int").alias("row_count"), statement.alias("stmt_text")
        )


def statement_mode(text: Column) -> Column:
    """Extract the write mode from the start of a statement line, or null if there is none."""
    return nullif(
        lower(regexp_extract(text, f"(?i)^({'|'.join(WRITE_MODES)}) ", 1)), lit("")
    )


def entry_count(text: Column) -> Column:
    """Count the rows in a rendered statement line of any write mode."""
    stripped = regexp_replace(text, f"{STRING_LITERAL}|{_NAME}", "")
    marker_pattern = when(statement_mode(text) == "delete", "^|,").otherwise(
        r": \(| SET "
    )
    return regexp_count(stripped, marker_pattern)


class StatementParser:
    """Parses statements of a given format back into rows, without a shuffle."""

    def __init__(self, statements: StatementFormat):
        self.head = statements.head
        self.mode = statements.mode
        self.opening = statements.opening
        self._schema = statements.schema
        self._policies = statements.policies
        self._types = statements.types
        self._properties = {} if self.mode == "delete" else self._schema.properties

    def check(self, lines_df: DataFrame, text_col: str) -> DataFrame:
        """Parse the lines that start with `opening`, setting `_reason` if any part of a line is invalid."""
        # Prepend a separator so that one pattern matches every entry; \G keeps the matches contiguous.
        separator = _SEPARATORS[self.mode]
        body = concat(lit(separator), substr(field(text_col), lit(len(self.head) + 1)))
        pattern = lit(rf"\G{separator}{self._entry_pattern()}")
        group_names = ["whole", *self._schema.key, "values"]
        matches = arrays_zip(
            *(
                regexp_extract_all(body, pattern, i).alias(name)
                for i, name in enumerate(group_names)
            )
        )
        value_pattern = lit(_ASSIGNED_VALUE if self.mode == "update" else _LISTED_VALUE)
        matches = transform(
            matches,
            lambda m: m.withField(
                "values", regexp_extract_all(m["values"], value_pattern)
            ),
        )
        matched_df = with_columns_evaluated_once(
            lines_df.filter(field(text_col).startswith(self.opening)),
            {"_texts": matches},
        )
        decoded_df = with_columns_evaluated_once(
            matched_df, {"_entries": transform("_texts", self._decode)}
        )
        is_malformed = array_join("_texts.whole", "") != body
        reason = when(is_malformed, "malformed_statement").when(
            array_contains("_entries._sound", False), "bad_value"
        )
        return decoded_df.withColumn(REASON, reason).drop("_texts")

    def rows(self, parsed_df: DataFrame, order_by: str) -> DataFrame:
        """Explode the valid lines from `check` into one row per entry, with `_order` set by line and position.

        Updates also keep their text in `_statement`, since each can fail independently of the rest of its line.
        """
        entries_df = parsed_df.filter(col(REASON).isNull()).select(
            order_by, posexplode("_entries").alias("_at", "_row")
        )
        return entries_df.select("_row.*", struct(order_by, "_at").alias(ORDER)).drop(
            "_sound"
        )

    def _entry_pattern(self) -> str:
        """Build the regex for one entry, with a capture group per key column and one for all values."""

        def id_pattern(name: str) -> str:
            if name in self._policies:
                return rf"{self._policies[name]}\(({STRING_LITERAL})\)"
            return f"({literal_pattern(self._schema.id_type)})"

        key_pattern = (
            id_pattern("vid")
            if self._schema.kind == TAG
            else f"{id_pattern('src')}->{id_pattern('dst')}(?:@({INTEGER}))?"
        )
        value_patterns = {
            name: f"(?:null|{literal_pattern(prop_type)})"
            for name, prop_type in self._properties.items()
        }
        if self.mode == "insert":
            return rf"{key_pattern}: \(({', '.join(value_patterns.values())})\)"
        if self.mode == "update":
            assignments = ",".join(
                f"{re.escape(quote_name(name))}={pattern}"
                for name, pattern in value_patterns.items()
            )
            return f"{re.escape(self.opening)}{key_pattern} SET ({assignments})"
        return f"{key_pattern}()"

    def _decode(self, entry: Column) -> Column:
        literals = {name: entry[name] for name in self._schema.key}
        if RANK in literals:
            literals[RANK] = when(literals[RANK] == "", "0").otherwise(literals[RANK])
        literals |= {
            name: entry["values"][index] for index, name in enumerate(self._properties)
        }
        values = {
            name: parse_literal(literal, self._types[name])
            for name, literal in literals.items()
        }
        is_valid = lit(True)
        for name, value in values.items():
            if self._types[name] != "string":
                is_valid &= (literals[name] == "null") | value.isNotNull()
        if self.mode == "update":
            values[STATEMENT] = substr(entry["whole"], lit(2))
        return struct(
            *(value.alias(name) for name, value in values.items()),
            is_valid.alias("_sound"),
        )
