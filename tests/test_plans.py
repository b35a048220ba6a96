"""Compare the built-in jobs against their reference SQL."""

import pytest

from edgeloom.plans import (
    algorithm_jobs,
    audits,
    bulk_exports,
    centrality,
    communities,
    moves,
    recovery,
    risk,
    statement_exports,
    store_reads,
    store_writes,
    structure,
    table_imports,
)
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [
    (algorithm_jobs.pagerank_store_job, algorithm_jobs.COMBINED_PAGERANK_SQL),
    (algorithm_jobs.connected_components_job, algorithm_jobs.BOUNDED_COMPONENTS_SQL),
    (algorithm_jobs.strong_components_job, algorithm_jobs.STRONG_COMPONENTS_SQL),
    (algorithm_jobs.label_propagation_job, algorithm_jobs.PROPAGATED_LABELS_SQL),
    (algorithm_jobs.shortest_paths_job, algorithm_jobs.LANDMARK_HOPS_SQL),
    (algorithm_jobs.kcore_job, algorithm_jobs.BOUNDED_CORE_SQL),
    (algorithm_jobs.triangle_count_job, algorithm_jobs.VERTEX_TRIANGLES_SQL),
    (algorithm_jobs.betweenness_job, algorithm_jobs.BETWEENNESS_SQL),
    (audits.partition_load_report, audits.PARTITION_LOADS_SQL),
    (audits.duplicate_key_report, audits.DUPLICATE_KEYS_SQL),
    (audits.dangling_edge_audit, audits.DANGLING_IDS_SQL),
    (audits.import_reconciliation, audits.RECONCILIATION_SQL),
    (bulk_exports.bulk_export_vertices, bulk_exports.PARTITIONED_PEOPLE_SQL),
    (bulk_exports.bulk_export_edges, bulk_exports.PARTITIONED_TRANSFERS_SQL),
    (bulk_exports.bulk_export_string_ids, bulk_exports.PARTITIONED_DEVICES_SQL),
    (centrality.weighted_pagerank, centrality.WEIGHTED_PAGERANK_SQL),
    (centrality.weighted_shortest_paths, centrality.CHEAPEST_PATHS_SQL),
    (centrality.copurchase_pagerank, centrality.COPURCHASE_PAGERANK_SQL),
    (centrality.top_ranked_per_city, centrality.TOP_RANKED_PER_CITY_SQL),
    (communities.connected_components_full, communities.CONNECTED_COMPONENTS_SQL),
    (communities.string_key_components, communities.STRING_KEY_COMPONENTS_SQL),
    (communities.isolated_islands, communities.ISOLATED_COMPONENTS_SQL),
    (communities.community_quality, communities.COMMUNITY_QUALITY_SQL),
    (communities.contract_graph_by_city, communities.PAYMENTS_BETWEEN_CITIES_SQL),
    (communities.community_recommendations, communities.COMMUNITY_RECOMMENDATIONS_SQL),
    (moves.client_write_job, moves.CLIENT_COUNTERS_SQL),
    (moves.import_result_files, moves.RECEIVED_SHARES_SQL),
    (moves.migrate_graph_job, moves.MIGRATED_GRAPH_SQL),
    (recovery.quarantine_vertex_rows, recovery.REJECTED_PEOPLE_SQL),
    (recovery.replay_quarantined_rows, recovery.REPLAYED_PEOPLE_SQL),
    (recovery.write_batches_to_sink, recovery.DELIVERY_RECEIPTS_SQL),
    (recovery.load_weighted_edge_text, recovery.PARSED_EDGE_LINES_SQL),
    (risk.transfer_rings, risk.TRANSFER_RINGS_SQL),
    (
        statement_exports.render_property_literals,
        statement_exports.PROPERTY_LITERALS_SQL,
    ),
    (
        statement_exports.render_insert_vertex_statements,
        statement_exports.VERTEX_INSERTS_SQL,
    ),
    (
        statement_exports.render_insert_edge_statements,
        statement_exports.EDGE_INSERT_ENTRIES_SQL,
    ),
    (
        statement_exports.render_update_statements,
        statement_exports.UPDATE_STATEMENTS_SQL,
    ),
    (
        statement_exports.render_delete_statements,
        statement_exports.DELETE_STATEMENTS_SQL,
    ),
    (statement_exports.restore_from_statements, statement_exports.RESTORED_PEOPLE_SQL),
    (store_reads.store_scan_vertices, store_reads.WIDENED_PEOPLE_SQL),
    (store_reads.store_scan_edges, store_reads.WIDENED_FRIENDSHIPS_SQL),
    (store_reads.store_graph_view, store_reads.FRIENDSHIPS_WITH_ENDPOINTS_SQL),
    (store_reads.union_edge_types, store_reads.WEIGHTED_EDGES_SQL),
    (store_reads.store_scan_keys_by_reader, store_reads.FRIENDSHIP_KEYS_BY_READER_SQL),
    (store_writes.store_insert_vertices, store_writes.PEOPLE_AFTER_INSERTS_SQL),
    (store_writes.store_update_vertices, store_writes.PEOPLE_AFTER_UPDATES_SQL),
    (store_writes.store_delete_vertices, store_writes.PEOPLE_AFTER_DELETES_SQL),
    (store_writes.store_insert_edges, store_writes.FRIENDSHIPS_AFTER_INSERTS_SQL),
    (store_writes.store_update_edges, store_writes.FRIENDSHIPS_AFTER_UPDATES_SQL),
    (store_writes.store_delete_edges, store_writes.FRIENDSHIPS_AFTER_DELETES_SQL),
    (store_writes.store_write_keys_as_properties, store_writes.TRANSFERS_WITH_KEYS_SQL),
    (store_writes.apply_vertex_change_log, store_writes.PEOPLE_AFTER_ALL_CHANGES_SQL),
    (
        store_writes.delete_vertices_with_edges,
        store_writes.FRIENDSHIPS_AFTER_ERASURE_SQL,
    ),
    (structure.neighbourhood_sizes, structure.NEIGHBOURHOOD_SIZES_SQL),
    (structure.graph_summary, structure.GRAPH_SUMMARY_SQL),
    (structure.degree_distribution, structure.DEGREE_DISTRIBUTION_SQL),
    (structure.clustering_coefficients, structure.CLUSTERING_COEFFICIENTS_SQL),
    (structure.vertex_measures_table, structure.VERTEX_MEASURES_SQL),
    (table_imports.import_edges_parquet, table_imports.LEDGER_EDGES_SQL),
    (table_imports.import_edges_sql, table_imports.YEARLY_PURCHASES_SQL),
    (table_imports.import_vertices_wide_cells, table_imports.DEVICES_SQL),
    (table_imports.import_edges_wide_cells, table_imports.SHARED_DEVICES_SQL),
    (table_imports.import_paged_with_restart, table_imports.PAGED_LINKS_SQL),
    (table_imports.import_edges_hashed_keys, table_imports.HASHED_LINKS_SQL),
    (table_imports.import_dry_run, table_imports.CONVERSION_COUNTS_SQL),
]


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=pytest.mark.job(run=job), id=job.__name__)
        for job, sql in JOBS_WITH_SQL
    ],
)
def test_job_matches_reference_sql(result, sql, tables_dir):
    assert_matches_sql(result, sql, tables_dir)


@pytest.mark.job(run=table_imports.import_graph_job)
def test_full_import_counters_match_reference_sql(result, tables_dir):
    assert_matches_sql(
        result.filter("seconds >= 0").drop("seconds"),
        table_imports.IMPORT_COUNTERS_SQL,
        tables_dir,
    )
