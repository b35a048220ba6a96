"""Replay statements from the error files of a previous import."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    last,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from edgeloom.errors import ConfigError
from edgeloom.jobs.import_config import ImportConfig, LabelConfig
from edgeloom.jobs.import_sinks import ClientSink, LabelSink, StoreSink, open_sink
from edgeloom.model import MODE, ORDER, POSITION, REASON
from edgeloom.operators.mapping import RecordMapper
from edgeloom.operators.statements import STATEMENT, StatementFormat, StatementParser
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import materialize, temporary_tables
from edgeloom.runtime.session import run_concurrently, create_local_dataframe
from edgeloom.sinks.error_folder import OUTCOMES, RELOAD, ErrorFolder, RecordCounts
from edgeloom.sources import read_source
from edgeloom.sources.files import with_position
from edgeloom.store.graph import GraphStore
from edgeloom.store.key_policies import resolve_ids


def reload_statements(
    store: GraphStore, config: ImportConfig, folder: str, dry_run: bool = False
) -> DataFrame:
    """Replay the text files under `folder` and return one row of line counts, `(succeeded, failed)`.

    A line is applied only if it is entirely valid and inserts, updates or deletes rows of a configured
    label, using only that label's properties. Changes are applied in order of file name, line number
    and position within the line. An update fails if its key does not exist at that point. Failed
    statements are quarantined unchanged to `statements/reload` in the error folder. If the reload modes
    include updates, each stored label's `outcomes` stage records success and failure counts per key.

    Lines for a label with a client sink are forwarded as is, without parsing.
    """
    spark = store.spark
    errors_path = config.errors or store.errors_path
    reloaders = [
        _LabelReloader(store, label, errors_path, config.reload_modes)
        for label in config.labels
    ]
    if len(
        {StatementFormat(reloader.sink.mapper.schema).head for reloader in reloaders}
    ) < len(reloaders):
        raise ConfigError(
            "a reload needs each label only once with the same properties"
        )

    lines = with_position(spark.read.text(folder, recursiveFileLookup=True))
    counts = RecordCounts()
    with temporary_tables(spark):
        for reloader in [
            reloader
            for reloader in reloaders
            if isinstance(reloader.sink, ClientSink) and not dry_run
        ]:
            counts += reloader.sink.reload(
                lines.filter(reloader.claims).select("value")
            )
            lines = lines.filter(~reloader.claims)
            reloaders.remove(reloader)
        validated = _validate_lines(lines, reloaders)
        if dry_run:
            counts += RecordCounts(*validated.agg(count("*"), count(REASON)).first())
        else:
            counts += ErrorFolder(spark, errors_path, "statements").quarantine(
                validated, RELOAD, line="value"
            )
            for reloader in reloaders:
                reloader.apply()
    return create_local_dataframe(
        spark, [(counts.accepted, counts.rejected)], "succeeded bigint, failed bigint"
    )


def _validate_lines(lines: DataFrame, reloaders: Sequence[_LabelReloader]) -> DataFrame:
    """Return one row per line. Lines that no label can fully apply have a `_reason` and `value`, in input order."""
    unmatched = lines.withColumn(REASON, lit("unknown_statement"))
    for reloader in reloaders:
        unmatched = unmatched.filter(~reloader.claims)
    results = union_all([unmatched, *(reloader.judge(lines) for reloader in reloaders)])
    # A line can match several labels because vertex deletes have no tag. A null reason (valid) sorts first.
    best_results = materialize(
        results.groupBy(POSITION).agg(F.min(struct(REASON, "value")).alias("verdict"))
    )
    is_invalid = col("verdict")[REASON].isNotNull()
    invalid = (
        best_results.filter(is_invalid)
        .repartitionByRange(POSITION)
        .sortWithinPartitions(POSITION)
    )
    return invalid.union(best_results.filter(~is_invalid)).select("verdict.*")


class _LabelReloader:
    """Reloads one label. Call `judge` to validate the lines, then `apply` to write the changes."""

    def __init__(
        self,
        store: GraphStore,
        label: LabelConfig,
        errors_path: str,
        modes: Sequence[str],
    ):
        self.sink = _open_reload_sink(store, label, errors_path, modes)
        mapper = self.sink.mapper
        self._parsers = [
            StatementParser(StatementFormat(mapper.schema, mode, mapper.policies))
            for mode in modes
        ]
        self.claims = lit(True).isin(
            *(col("value").startswith(parser.opening) for parser in self._parsers)
        )
        self._changes: DataFrame | None = None
        self._outcomes: DataFrame | None = None

    def judge(self, lines: DataFrame) -> DataFrame:
        """Validate this label's lines and return `(_position, _reason, value)`. `value` is null for valid lines."""
        invalid_text = when(col(REASON).isNotNull(), col("value"))
        checks = [
            parser.check(lines, "value").withColumn("value", invalid_text)
            for parser in self._parsers
        ]
        validated_dfs = run_concurrently(
            lines.sparkSession, *(partial(materialize, check) for check in checks)
        )
        results = union_all(
            df.select(POSITION, REASON, "value") for df in validated_dfs
        )
        change_dfs = (
            p.rows(df, POSITION).withColumn(MODE, lit(p.mode))
            for p, df in zip(self._parsers, validated_dfs)
        )
        self._changes = union_all(change_dfs, fill_missing=True)
        if STATEMENT not in self._changes.columns or not isinstance(
            self.sink, StoreSink
        ):
            return results

        self._outcomes = materialize(_flag_failed_updates(self.sink, self._changes))
        failures_by_line = self._outcomes.filter("failed").groupBy(
            col(ORDER)[POSITION].alias(POSITION)
        )
        statements = sort_array(collect_list(struct(ORDER, STATEMENT)))[STATEMENT]
        results = results.join(
            failures_by_line.agg(array_join(statements, ";").alias("updates")),
            POSITION,
            "left",
        )
        reason = coalesce(REASON, when(col("updates").isNotNull(), "unknown_key"))
        return results.select(
            POSITION, reason.alias(REASON), coalesce("value", "updates").alias("value")
        )

    def apply(self) -> None:
        """Write the changes parsed from the valid lines."""
        self.sink.write(self._changes.drop(STATEMENT))
        if self._outcomes is not None:
            count_exprs = [
                expr("count_if(NOT failed) AS succeeded"),
                expr("count_if(failed) AS failed"),
            ]
            self.sink.errors.keep(
                self._outcomes.groupBy(*self.sink.mapper.schema.key).agg(*count_exprs),
                OUTCOMES,
            )


def _flag_failed_updates(sink: LabelSink, changes: DataFrame) -> DataFrame:
    """Return each change's key, order and statement, with `failed` set for updates to a missing key.

    Changes to a key are sorted only within each file split, which spreads a hot key across many
    tasks. Whether the key exists at the start of a split is derived from one summary row per split.
    """
    schema = sink.mapper.schema
    key_cols = sink.mapper.schema.key
    split = col(ORDER)[POSITION].dropFields("place")
    exists_after = nullif(MODE, lit("update")) == "insert"
    changes = resolve_ids(sink.store, changes, sink.mapper.policies)
    changes = changes.select(
        *key_cols, ORDER, STATEMENT, split.alias("split"), exists_after.alias("exists")
    )

    non_update_order = when(col("exists").isNotNull(), col(ORDER))
    split_states = changes.groupBy(*key_cols, "split").agg(
        max_by("exists", non_update_order).alias("exists")
    )
    if table := sink.store.find(schema.kind, schema.name):
        # Keys already in the store get a null split, so they sort first.
        existing_keys = (
            table.read()
            .join(split_states, key_cols, "left_semi")
            .select(*key_cols, lit(True).alias("exists"))
        )
        split_states = split_states.unionByName(existing_keys, allowMissingColumns=True)

    def existed_before(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*key_cols, *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("exists", ignorenulls=True).over(window)

    initial_states = split_states.select(
        *key_cols, "split", existed_before("split").alias("existed")
    )
    key_exists = coalesce(existed_before(ORDER, "split"), "existed", lit(False))
    failed = (col("exists").isNull() & ~key_exists).alias("failed")
    return changes.join(initial_states, [*key_cols, "split"]).select(
        *key_cols, ORDER, STATEMENT, failed
    )


def _open_reload_sink(
    store: GraphStore, label: LabelConfig, errors_path: str, modes: Sequence[str]
) -> LabelSink:
    """Open the label's sink. The source schema is read only if a property type is neither stored nor declared."""
    stored_schema = store.schema(label.kind, label.name)
    mode_field = None if list(modes) == ["insert"] else MODE
    mapping = dataclasses.replace(
        label.mapping, order_by=[ORDER], mode="insert", mode_field=mode_field
    )
    untyped_properties = sorted(
        set(mapping.properties) - set(mapping.known_types(stored_schema))
    )
    if not untyped_properties:
        source_schema = StructType(
            [StructField(name, StringType()) for name in mapping.source_fields]
        )
    elif label.source:
        source_schema = StructType(list(read_source(store.spark, label.source).schema))
    else:
        raise ConfigError(
            f"declare the type of {', '.join(untyped_properties)} to reload {label.name}"
        )
    mapper = RecordMapper(
        mapping,
        source_schema.add(ORDER, "string").add(MODE, "string"),
        store.id_type,
        stored_schema,
    )
    return open_sink(
        label.sink, store, mapper, ErrorFolder(store.spark, errors_path, label.name)
    )
