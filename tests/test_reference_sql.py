"""Queries compared with their DuckDB reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from labprep.jobs import catalog as jc
from labprep.jobs import pairs as jp
from labprep.jobs import reports as jr
from labprep.jobs import signals as js
from tests.compare import assert_same

CASES = [
    (jc.parse_name_fields, jc.PARSE_NAME_FIELDS_SQL),
    (jc.strip_units, jc.STRIP_UNITS_SQL),
    (jc.canonical_material, jc.CANONICAL_MATERIAL_SQL),
    (jc.canonical_starting_material, jc.CANONICAL_STARTING_MATERIAL_SQL),
    (jc.normalize_particle, jc.NORMALIZE_PARTICLE_SQL),
    (jc.normalize_replicate, jc.NORMALIZE_REPLICATE_SQL),
    (jc.dedup_by_content, jc.DEDUP_BY_CONTENT_SQL),
    (jc.content_hash, jc.CONTENT_HASH_SQL),
    (jc.list_source_files, jc.LIST_SOURCE_FILES_SQL),
    (jc.duplicate_file_groups, jc.DUPLICATE_FILE_GROUPS_SQL),
    (jp.scan_manifests, jp.SCAN_MANIFESTS_SQL),
    (jp.explode_pairs, jp.EXPLODE_PAIRS_SQL),
    (jp.lookup_fixed_label, jp.LOOKUP_FIXED_LABEL_SQL),
    (jp.dangling_pair_references, jp.DANGLING_PAIR_REFERENCES_SQL),
    (jp.skip_processed, jp.SKIP_PROCESSED_SQL),
    (jp.resume_paired_build, jp.RESUME_PAIRED_BUILD_SQL),
    (jc.scan_instrument_headers, jc.SCAN_INSTRUMENT_HEADERS_SQL),
    (jc.resolve_detector_mode, jc.RESOLVE_DETECTOR_MODE_SQL),
    (jc.resolve_instrument, jc.RESOLVE_INSTRUMENT_SQL),
    (jc.resolve_field_width, jc.RESOLVE_FIELD_WIDTH_SQL),
    (jc.build_catalog, jc.BUILD_CATALOG_SQL),
    (jc.filter_range, jc.FILTER_RANGE_SQL),
    (jc.filter_values, jc.FILTER_VALUES_SQL),
    (jc.catalog_value_counts, jc.CATALOG_VALUE_COUNTS_SQL),
    (jc.filter_spec, jc.FILTER_SPEC_SQL),
    (jc.named_subsets, jc.NAMED_SUBSETS_SQL),
    (jc.encode_labels, jc.ENCODE_LABELS_SQL),
    (jr.distinct_classes, jr.DISTINCT_CLASSES_SQL),
    (js.scan_text_points, js.SCAN_TEXT_POINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)
