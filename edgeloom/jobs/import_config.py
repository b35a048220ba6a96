"""Import job configuration. Rejects unknown and conflicting settings."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from edgeloom.errors import ConfigError
from edgeloom.jobs.paging import PagingConfig
from edgeloom.model import DEFAULT_BATCH, EDGE_TYPE, TAG, WRITE_MODES
from edgeloom.operators.mapping import GeoFields, KeyField, LabelMapping
from edgeloom.runtime.settings import at_least, call_with_settings, validate_choice
from edgeloom.sources import JSON_READERS, MESSAGE_READERS, source_type
from edgeloom.sources.streams import MESSAGE_ORDER
from edgeloom.streaming.queries import DEFAULT_INTERVAL_SECONDS

Section = Mapping[str, Any]
Repair = Mapping[str, str] | Callable[[DataFrame], DataFrame]


@dataclass
class LabelConfig:
    """Configuration for one entry in `tags` or `edges`.

    Attributes:
        source: Source settings; see `edgeloom.sources`.
        sink: Sink type or settings; see `edgeloom.jobs.import_sinks`.
        vid, src, dst: The vertex id field, or `{"field": ..., "policy": "hash" or "uuid"}`.
        geo: `{"lat": ..., "lng": ...}` instead of `src`, to create edges from the enclosing geo cells.
        rank: The edge rank field. If unset, the rank is 0.
        fields, properties: Parallel lists of source fields and their target properties. Blank
            fields are skipped, and `properties` defaults to the field names.
        types: Types for properties that are not yet in the stored label's schema.
        exponents: Whether float and double strings may use scientific notation, as in 5.0E-4.
            Enabled by default only for JSON sources.
        order_by: Fields that order records with the same key, optionally with types; the latest wins.
            By default, file records are ordered by position and messages by publish time.
        mode, mode_field: The write mode for all records, or the field that holds each record's mode.
        batch: The maximum number of rows per statement.
        partitions: The number of partitions used to convert records; defaults to the source's
            partitioning. For a stream, the number of state partitions.
        pages: Settings for resumable, paginated loading; see `PagingConfig`.
        repair: A transformation applied to rejected records before a retry: SQL expressions keyed by
            field, or a function of the DataFrame. A recovered record never overwrites a newer one.
        interval_seconds: The trigger interval between streaming micro-batches.
    """

    kind: str
    name: str
    source: Section | None = None
    sink: str | Section = "store"
    vid: str | Section | None = None
    src: str | Section | None = None
    dst: str | Section | None = None
    geo: Section | None = None
    rank: str | None = None
    fields: Sequence[str] = ()
    properties: Sequence[str] | None = None
    types: Mapping[str, str] = dataclasses.field(default_factory=dict)
    exponents: bool | None = None
    order_by: Sequence[str] | Mapping[str, str] = ()
    mode: str = "insert"
    mode_field: str | None = None
    batch: int = DEFAULT_BATCH
    partitions: int | None = None
    pages: Section | None = None
    repair: Repair | None = None
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS

    def __post_init__(self) -> None:
        if self.partitions is not None:
            at_least(f"the partitions of {self.name}", self.partitions, 1)
        at_least(f"the interval_seconds of {self.name}", self.interval_seconds, 0)
        self.source_type = source_type(self.source) if self.source is not None else None
        self.paging = (
            call_with_settings(f"the pages of {self.name}", PagingConfig, self.pages)
            if self.pages
            else None
        )
        self.mapping = LabelMapping(
            self.kind,
            self.name,
            self._ids(),
            self._paired_fields(),
            rank=self.rank,
            geo=(
                call_with_settings(
                    f"the geo fields of {self.name}", GeoFields, self.geo
                )
                if self.geo
                else None
            ),
            types=self.types,
            order_by=self.order_by or self._natural_order(),
            mode=self.mode,
            mode_field=self.mode_field,
            batch=self.batch,
            exponents=(
                self.source_type in JSON_READERS
                if self.exponents is None
                else self.exponents
            ),
        )

    def _natural_order(self) -> Sequence[str]:
        if self.paging:
            return self.paging.order_by
        return MESSAGE_ORDER if self.source_type in MESSAGE_READERS else ()

    def _ids(self) -> dict[str, KeyField]:
        id_fields = {
            name: key
            for name, key in (("vid", self.vid), ("src", self.src), ("dst", self.dst))
            if key
        }
        if self.kind == TAG and (list(id_fields) != ["vid"] or self.geo or self.rank):
            raise ConfigError(
                f"the tag {self.name} needs vid, and cannot have src, dst, geo or rank"
            )
        if self.kind == EDGE_TYPE and list(id_fields) != (
            ["dst"] if self.geo else ["src", "dst"]
        ):
            raise ConfigError(
                f"the edge type {self.name} needs dst and one of src and geo, and cannot have vid"
            )
        sections = {
            name: {"field": key} if isinstance(key, str) else key
            for name, key in id_fields.items()
        }
        return {
            name: call_with_settings(f"the {name} of {self.name}", KeyField, key)
            for name, key in sections.items()
        }

    def _paired_fields(self) -> dict[str, str]:
        property_names = self.fields if self.properties is None else self.properties
        if len(property_names) != len(self.fields):
            raise ConfigError(
                f"{self.name} has {len(self.fields)} fields for {len(property_names)} properties"
            )
        pairs = [
            (name, field)
            for name, field in zip(property_names, self.fields)
            if field.strip()
        ]
        if len(dict(pairs)) != len(pairs):
            raise ConfigError(f"{self.name} feeds a property from more than one field")
        return dict(pairs)


@dataclass
class ImportConfig:
    """Top-level import job configuration.

    Attributes:
        graph: The `path` of the graph and, for a new graph, its `id_type` and `partitions`.
        tags, edges: The labels to load; see `LabelConfig`.
        errors: The folder for rejected records. Defaults to the graph's error folder.
        retry: Whether to retry the rejected records and failed statements of all labels once at
            the end. Records of a label with a `repair` are always retried.
        reload_modes: The write modes that a reload applies; statements in other modes fail again.
        until_caught_up: Whether streams stop after consuming all available data, instead of
            running indefinitely. The next run resumes from that point.
    """

    graph: Section
    tags: Sequence[Section] = ()
    edges: Sequence[Section] = ()
    errors: str | None = None
    retry: bool = False
    reload_modes: Sequence[str] = WRITE_MODES
    until_caught_up: bool = False

    def __post_init__(self) -> None:
        self.reload_modes = [
            validate_choice("write mode", mode, WRITE_MODES)
            for mode in self.reload_modes
        ]
        at_least("the number of reload_modes", len(self.reload_modes), 1)
        sections = [(TAG, section) for section in self.tags] + [
            (EDGE_TYPE, section) for section in self.edges
        ]
        if not sections:
            raise ConfigError("an import needs at least one entry in tags or edges")
        self.labels = [
            call_with_settings(f"the label {s.get('name')}", LabelConfig, s, kind)
            for kind, s in sections
        ]
