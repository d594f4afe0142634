"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant is one statement over the input tables registered as views under
their own names (`safety_raw`, `feature_catalog`, `label_cache`). They restate
the pipeline's rules independently of the Spark code and serve as test
oracles. `PIPELINE` holds the shared stages as common table expressions.
"""

from __future__ import annotations

from saferow import vehicles as V
from saferow.functions.text import (
    _DIGITS_FROM,
    _DIGITS_TO,
    ABSENT_TOKENS,
    OPTIONAL_TOKENS,
    STANDARD_TOKENS,
    STRIP_CHARS,
)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_lit(v) for v in values)


# The strip set as an expression of code points.
WS = " || ".join(f"chr({ord(c)})" for c in STRIP_CHARS)
NUMERIC = ["src_row", "MODEL_YR", "CURB_WEIGHT", "OVERALL_STARS", "FRNT_STARS", "SIDE_STARS", "ROLLOVER_STARS"]
DOUBLES = ["CURB_WEIGHT", "OVERALL_STARS", "FRNT_STARS", "SIDE_STARS", "ROLLOVER_STARS"]
NON_EQUIPMENT = [c for c, _ in V.DECLARED_COLUMNS]
VEHICLE_COLUMNS = ["vehicle_id"] + NON_EQUIPMENT + ["NUM_OF_SEATING_MIN"]


def _strip(x: str) -> str:
    return f"trim({x}, {WS})"


def _rule(x: str) -> str:
    # Full Unicode lower-casing maps dotted capital I to i + combining dot.
    lowered = f"lower(replace({_strip(x)}, chr(304), 'i' || chr(775)))"
    core = _strip(f"regexp_replace({lowered}, '[(\\[][^()\\[\\]]*[)\\]]$', '')")
    return (
        f"CASE WHEN {core} IN ({_in_list(STANDARD_TOKENS)}) THEN 2 "
        f"WHEN {core} IN ({_in_list(OPTIONAL_TOKENS)}) THEN 1 "
        f"WHEN {core} IN ({_in_list(ABSENT_TOKENS)}) THEN 0 END"
    )


def _drive(x: str) -> str:
    k = f"upper({_strip(x)})"
    fixes = " ".join(f"WHEN {k} = {_lit(a)} THEN {_lit(b)}" for a, b in V.DRIVE_TRAIN_FIXES.items())
    return f"CASE WHEN {k} = '' THEN NULL {fixes} ELSE {k} END"


def _frame(x: str) -> str:
    s = _strip(x)
    names = " ".join(f"WHEN lower({s}) = {_lit(a)} THEN {_lit(b)}" for a, b in V.BODY_FRAME_NAMES.items())
    return f"CASE WHEN {s} = '' THEN NULL {names} ELSE {s} END"


def _first_int(x: str) -> str:
    run = f"regexp_extract({x}, '\\p{{Nd}}+')"
    return f"TRY_CAST(translate({run}, {_lit(_DIGITS_FROM)}, {_lit(_DIGITS_TO)}) AS BIGINT)"


def _pearson(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


_numeric = ", ".join(_lit(c) for c in NUMERIC)
_doubles = ", ".join(_lit(c) for c in DOUBLES)
_tokens = _in_list(V.MISSING_TOKENS)
_non_equipment = ", ".join(NON_EQUIPMENT)

PIPELINE = f"""
WITH raw AS (
  SELECT src_row, MODEL_YR,
    list_filter([COLUMNS(lambda c: c NOT IN ({_numeric}))::VARCHAR], lambda e: e NOT IN ({_tokens}))[1],
    list_filter([COLUMNS([{_doubles}])::DOUBLE], lambda e: NOT isnan(e))[1]
  FROM safety_raw
),
kept AS (
  SELECT * EXCLUDE (src_row), min(src_row) AS src_row FROM raw GROUP BY ALL
),
wide AS (
  SELECT row_number() OVER (ORDER BY src_row) - 1 AS vehicle_id, * FROM kept
),
vehicles AS (
  SELECT vehicle_id, src_row, MAKE, MODEL, MODEL_YR, VEHICLE_TYPE, VEHICLE_CLASS, BODY_STYLE,
    {_drive('DRIVE_TRAIN')} AS DRIVE_TRAIN,
    {_frame('BODY_FRAME')} AS BODY_FRAME,
    NUM_OF_SEATING,
    CASE WHEN CURB_WEIGHT = 0 THEN NULL ELSE CURB_WEIGHT END AS CURB_WEIGHT,
    OVERALL_STARS, FRNT_STARS, SIDE_STARS, ROLLOVER_STARS, NOTES,
    {_first_int('NUM_OF_SEATING')} AS NUM_OF_SEATING_MIN
  FROM wide
),
melted AS (
  UNPIVOT (SELECT vehicle_id, COLUMNS(* EXCLUDE (vehicle_id, {_non_equipment})) FROM wide)
  ON COLUMNS(* EXCLUDE (vehicle_id)) INTO NAME feature VALUE raw_value
),
equipment AS (
  SELECT m.vehicle_id, m.feature, m.raw_value
  FROM melted m JOIN feature_catalog f ON m.feature = f.feature
  WHERE {_strip('m.raw_value')} <> ''
),
core AS (
  SELECT e.* FROM equipment e JOIN feature_catalog f ON e.feature = f.feature WHERE f.is_core
),
cache_eff AS (
  SELECT feature, raw_value, level,
    CASE WHEN lower({_strip('confidence')}) IN ('high', 'medium', 'low') THEN lower({_strip('confidence')}) END AS confidence,
    source, cached_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feature, raw_value
      ORDER BY cached_at, level, confidence NULLS FIRST, source NULLS FIRST) AS rn
    FROM label_cache WHERE level IN (0, 1, 2)
  ) WHERE rn = 1
),
levels AS (
  SELECT c.vehicle_id, c.feature,
    CAST(coalesce(c.rule_level, ce.level) AS INTEGER) AS level,
    CASE WHEN c.rule_level IS NOT NULL THEN 'rule' WHEN ce.level IS NOT NULL THEN 'llm' ELSE 'unresolved' END AS source
  FROM (SELECT *, {_rule('raw_value')} AS rule_level FROM core) c
  LEFT JOIN cache_eff ce ON c.feature = ce.feature AND c.raw_value = ce.raw_value
),
scores AS (
  SELECT vehicle_id, avg(level) AS equipment_score, count(level) AS n_features_scored
  FROM levels WHERE level IS NOT NULL GROUP BY vehicle_id
),
variants AS (
  SELECT vehicle_id, avg(level) AS score_full, avg(CASE WHEN source = 'rule' THEN level END) AS score_rule_only
  FROM levels GROUP BY vehicle_id
),
paired AS (
  SELECT v.vehicle_id, v.MODEL_YR, v.OVERALL_STARS, s.score_full, s.score_rule_only
  FROM vehicles v JOIN variants s USING (vehicle_id) WHERE v.OVERALL_STARS IS NOT NULL
),
pairs AS (
  SELECT DISTINCT feature, raw_value FROM core
),
residual AS (
  SELECT feature, raw_value, {_rule('raw_value')} AS rule_level FROM pairs
)
"""

_vehicle_cols = ", ".join(VEHICLE_COLUMNS)

SPLIT_ENTITY_TABLE_SQL = PIPELINE + f"SELECT {_vehicle_cols} FROM vehicles"
FILTER_RATED_SEGMENTS_SQL = PIPELINE + (
    f"SELECT {_vehicle_cols} FROM vehicles WHERE OVERALL_STARS IS NOT NULL AND VEHICLE_TYPE IN ('PC', 'MPV', 'TRUCK')"
)
SURROGATE_ID_SQL = PIPELINE + "SELECT vehicle_id, src_row FROM wide"
PROTOCOL_ERA_SQL = PIPELINE + (
    "SELECT vehicle_id, MODEL_YR, CASE WHEN MODEL_YR >= 2011 THEN 'Post-2011 protocol' "
    "ELSE 'Pre-2011 protocol' END AS protocol_era FROM vehicles"
)
YEAR_BIN_SQL = PIPELINE + "SELECT vehicle_id, MODEL_YR, CAST(floor(MODEL_YR / 5) * 5 AS BIGINT) AS yr_bin FROM vehicles"
DROP_BLANK_VALUES_SQL = PIPELINE + "SELECT vehicle_id, feature, raw_value FROM equipment"
FILTER_FEATURES_SQL = PIPELINE + "SELECT vehicle_id, feature, raw_value FROM core"
RULE_CLASSIFY_SQL = PIPELINE + (
    f"SELECT vehicle_id, feature, raw_value, CAST({_rule('raw_value')} AS INTEGER) AS rule_level, "
    f"CASE WHEN {_rule('raw_value')} IS NOT NULL THEN 'high' END AS rule_confidence FROM equipment"
)
DISTINCT_VALUES_SQL = PIPELINE + "SELECT feature, raw_value FROM pairs"
RULE_RESIDUAL_SQL = PIPELINE + (
    "SELECT feature, raw_value, CAST(rule_level AS INTEGER) AS rule_level, rule_level IS NOT NULL AS resolved FROM residual"
)
UNCACHED_VALUES_SQL = PIPELINE + (
    "SELECT r.feature, r.raw_value FROM residual r WHERE r.rule_level IS NULL "
    "AND NOT EXISTS (SELECT 1 FROM cache_eff c WHERE c.feature = r.feature AND c.raw_value = r.raw_value)"
)
RESOLVE_LEVELS_SQL = PIPELINE + "SELECT vehicle_id, feature, level, source FROM levels"
CACHE_LOOKUP_SQL = PIPELINE + (
    "SELECT c.vehicle_id, c.feature, c.raw_value, CAST(ce.level AS INTEGER) AS cached_level "
    "FROM core c LEFT JOIN cache_eff ce ON c.feature = ce.feature AND c.raw_value = ce.raw_value"
)
JOIN_RULE_AND_MODEL_SQL = PIPELINE + (
    "SELECT r.feature, r.raw_value, CAST(r.rule_level AS INTEGER) AS rule_level, CAST(c.level AS INTEGER) AS cached_level, "
    "c.source AS cached_source FROM residual r JOIN cache_eff c ON r.feature = c.feature AND r.raw_value = c.raw_value "
    "WHERE r.rule_level IS NOT NULL"
)
LABEL_AGREEMENT_SQL = PIPELINE + (
    "SELECT count(*) AS n_compared, CAST(count(*) FILTER (WHERE c.level = r.rule_level) AS BIGINT) AS n_agree, "
    "coalesce(100.0 * count(*) FILTER (WHERE c.level = r.rule_level) / nullif(count(*), 0), 0.0) AS pct_agree "
    "FROM residual r JOIN cache_eff c ON r.feature = c.feature AND r.raw_value = c.raw_value "
    "WHERE r.rule_level IS NOT NULL AND c.source = 'llm'"
)
LABEL_DISAGREEMENTS_SQL = PIPELINE + (
    "SELECT r.feature, r.raw_value, CAST(r.rule_level AS INTEGER) AS rule_level, CAST(c.level AS INTEGER) AS llm_level "
    "FROM residual r JOIN cache_eff c ON r.feature = c.feature AND r.raw_value = c.raw_value "
    "WHERE r.rule_level IS NOT NULL AND c.source = 'llm' AND c.level <> r.rule_level"
)
EQUIPMENT_SCORE_SQL = PIPELINE + "SELECT vehicle_id, equipment_score, n_features_scored FROM scores"
SCORE_VARIANTS_SQL = PIPELINE + "SELECT vehicle_id, score_full, score_rule_only FROM variants"
JOIN_SCORE_VARIANTS_SQL = PIPELINE + "SELECT vehicle_id, MODEL_YR, OVERALL_STARS, score_full, score_rule_only FROM paired"
JOIN_SCORES_SQL = PIPELINE + (
    f"SELECT {', '.join('v.' + c for c in VEHICLE_COLUMNS)}, s.equipment_score, s.n_features_scored "
    "FROM vehicles v JOIN scores s USING (vehicle_id)"
)
SOURCE_COUNTS_SQL = PIPELINE + (
    "SELECT s.source, count(l.source) AS n_rows FROM (VALUES ('rule'), ('llm'), ('unresolved')) AS s(source) "
    "LEFT JOIN levels l ON l.source = s.source GROUP BY s.source"
)
LABEL_COVERAGE_SQL = PIPELINE + (
    "SELECT count(*) AS n_rows, count(*) FILTER (WHERE source = 'rule') / nullif(count(*), 0) AS share_rule, "
    "count(*) FILTER (WHERE source IN ('rule', 'llm')) / nullif(count(*), 0) AS share_with_model FROM levels"
)
LABEL_WORKLIST_COUNTS_SQL = PIPELINE + (
    "SELECT (SELECT count(*) FROM pairs) AS n_distinct, "
    "(SELECT count(*) FROM residual WHERE rule_level IS NULL) AS n_unresolved, "
    "(SELECT count(*) FROM residual r WHERE r.rule_level IS NULL AND NOT EXISTS "
    "(SELECT 1 FROM cache_eff c WHERE c.feature = r.feature AND c.raw_value = r.raw_value)) AS n_uncached, "
    "(SELECT count(*) FROM cache_eff) AS n_cached"
)
SCORE_DELTA_SQL = PIPELINE + (
    "SELECT count(*) AS n, avg(abs(score_full - score_rule_only)) AS mean_abs_delta, "
    "avg(score_full - score_rule_only) AS mean_delta FROM variants "
    "WHERE score_full IS NOT NULL AND score_rule_only IS NOT NULL"
)
TREND_BY_YEAR_SQL = PIPELINE + (
    "SELECT MODEL_YR, avg(OVERALL_STARS) AS avg_overall_stars, count(*) AS n FROM vehicles "
    "WHERE OVERALL_STARS IS NOT NULL GROUP BY MODEL_YR"
)
TREND_BY_YEAR_TYPE_SQL = PIPELINE + (
    "SELECT MODEL_YR, VEHICLE_TYPE, avg(OVERALL_STARS) AS avg_overall_stars, count(*) AS n FROM vehicles "
    "WHERE OVERALL_STARS IS NOT NULL AND VEHICLE_TYPE IN ('PC', 'MPV', 'TRUCK') GROUP BY MODEL_YR, VEHICLE_TYPE"
)
SORT_BY_YEAR_SQL = PIPELINE + (
    "SELECT row_number() OVER (ORDER BY MODEL_YR ASC NULLS LAST, VEHICLE_TYPE) AS pos, * FROM ("
    "SELECT MODEL_YR, VEHICLE_TYPE, avg(OVERALL_STARS) AS avg_overall_stars, count(*) AS n FROM vehicles "
    "WHERE OVERALL_STARS IS NOT NULL AND VEHICLE_TYPE IN ('PC', 'MPV', 'TRUCK') GROUP BY MODEL_YR, VEHICLE_TYPE)"
)
POOLED_CORRELATION_SQL = PIPELINE + (
    f"SELECT count(*) AS n, {_pearson('score_full', 'OVERALL_STARS')} AS corr_full, "
    f"{_pearson('score_rule_only', 'OVERALL_STARS')} AS corr_rule_only FROM paired"
)
BINNED_CORRELATION_SQL = PIPELINE + (
    f"SELECT CAST(floor(MODEL_YR / 5) * 5 AS BIGINT) AS yr_bin, count(*) AS n, "
    f"{_pearson('score_full', 'OVERALL_STARS')} AS corr_full, "
    f"{_pearson('score_rule_only', 'OVERALL_STARS')} AS corr_rule_only "
    "FROM paired WHERE MODEL_YR IS NOT NULL GROUP BY 1"
)
SEGMENT_PROFILE_SQL = PIPELINE + (
    "SELECT v.VEHICLE_TYPE, count(*) AS n_rated, count(s.equipment_score) AS n_scored, "
    "avg(s.equipment_score) AS avg_equipment_score, avg(v.OVERALL_STARS) AS avg_overall_stars "
    "FROM vehicles v LEFT JOIN scores s USING (vehicle_id) WHERE v.OVERALL_STARS IS NOT NULL GROUP BY v.VEHICLE_TYPE"
)
VALUE_FREQUENCY_SQL = PIPELINE + "SELECT feature, raw_value, count(*) AS n_rows FROM equipment GROUP BY feature, raw_value"
DISTINCT_PER_FEATURE_SQL = PIPELINE + (
    f"SELECT feature, count(DISTINCT raw_value) AS n_distinct_values FROM equipment "
    f"WHERE feature IN ({_in_list(V.DISTINCT_FEATURES)}) GROUP BY feature"
)
SORT_BY_MEASURE_SQL = PIPELINE + (
    "SELECT row_number() OVER (ORDER BY n_distinct_values DESC, feature) AS pos, feature, n_distinct_values FROM ("
    "SELECT feature, count(DISTINCT raw_value) AS n_distinct_values FROM equipment GROUP BY feature)"
)
DUPLICATE_COUNT_SQL = PIPELINE + "SELECT (SELECT count(*) FROM raw) - (SELECT count(*) FROM kept) AS n_duplicates"
SENTINEL_COUNT_SQL = PIPELINE + "SELECT count(*) FILTER (WHERE CURB_WEIGHT = 0) AS n_zero FROM kept"
SENTINEL_TO_NULL_SQL = PIPELINE + "SELECT src_row, CASE WHEN CURB_WEIGHT = 0 THEN NULL ELSE CURB_WEIGHT END AS CURB_WEIGHT FROM raw"
NORMALIZE_DRIVE_TRAIN_SQL = PIPELINE + f"SELECT src_row, {_drive('DRIVE_TRAIN')} AS DRIVE_TRAIN FROM raw"
NORMALIZE_BODY_FRAME_SQL = PIPELINE + f"SELECT src_row, {_frame('BODY_FRAME')} AS BODY_FRAME FROM raw"
EXTRACT_FIRST_INT_SQL = PIPELINE + (
    f"SELECT src_row, NUM_OF_SEATING, {_first_int('NUM_OF_SEATING')} AS NUM_OF_SEATING_MIN FROM raw"
)
MODEL_FEATURES_SQL = PIPELINE + (
    "SELECT v.vehicle_id, v.MODEL_YR, s.equipment_score, "
    "CAST(v.VEHICLE_TYPE = 'MPV' AS INTEGER) AS VEHICLE_TYPE_MPV, CAST(v.VEHICLE_TYPE = 'PC' AS INTEGER) AS VEHICLE_TYPE_PC, "
    "CAST(v.VEHICLE_TYPE = 'TRUCK' AS INTEGER) AS VEHICLE_TYPE_TRUCK, v.OVERALL_STARS "
    "FROM vehicles v JOIN scores s USING (vehicle_id) "
    "WHERE v.OVERALL_STARS IS NOT NULL AND v.VEHICLE_TYPE IN ('PC', 'MPV', 'TRUCK')"
)
TRAIN_TEST_SPLIT_SQL = PIPELINE + (
    "SELECT v.vehicle_id, md5('42:' || CAST(v.vehicle_id AS VARCHAR)) < '33333333' AS is_test "
    "FROM vehicles v JOIN scores s USING (vehicle_id) "
    "WHERE v.OVERALL_STARS IS NOT NULL AND v.VEHICLE_TYPE IN ('PC', 'MPV', 'TRUCK')"
)
TABLE_COUNTS_SQL = PIPELINE + (
    "SELECT 'raw' AS stage, (SELECT count(*) FROM raw) AS n_rows, 71 AS n_columns UNION ALL "
    "SELECT 'vehicles', (SELECT count(*) FROM vehicles), 18 UNION ALL "
    "SELECT 'equipment', (SELECT count(*) FROM equipment), 3 UNION ALL "
    "SELECT 'equipment_levels', (SELECT count(*) FROM levels), 4 UNION ALL "
    "SELECT 'vehicle_equipment_score', (SELECT count(*) FROM scores), 3"
)
CACHE_VALIDATE_SQL = (
    "SELECT feature, raw_value, level, confidence, source, cached_at, "
    "CASE WHEN level IS NULL OR level NOT IN (0, 1, 2) THEN 'level' "
    f"WHEN confidence IS NULL OR lower({_strip('confidence')}) NOT IN ('high', 'medium', 'low') THEN 'confidence' "
    "ELSE 'source' END AS reason FROM label_cache "
    "WHERE level IS NULL OR level NOT IN (0, 1, 2) "
    f"OR confidence IS NULL OR lower({_strip('confidence')}) NOT IN ('high', 'medium', 'low') "
    "OR source IS NULL OR source NOT IN ('llm', 'rule')"
)

# Query name → reference SQL.
BY_QUERY = {
    "split_entity_table": SPLIT_ENTITY_TABLE_SQL,
    "filter_rated_segments": FILTER_RATED_SEGMENTS_SQL,
    "surrogate_id": SURROGATE_ID_SQL,
    "protocol_era": PROTOCOL_ERA_SQL,
    "year_bin": YEAR_BIN_SQL,
    "drop_blank_values": DROP_BLANK_VALUES_SQL,
    "filter_features": FILTER_FEATURES_SQL,
    "rule_classify": RULE_CLASSIFY_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "rule_residual": RULE_RESIDUAL_SQL,
    "uncached_values": UNCACHED_VALUES_SQL,
    "resolve_levels": RESOLVE_LEVELS_SQL,
    "cache_lookup": CACHE_LOOKUP_SQL,
    "join_rule_and_model": JOIN_RULE_AND_MODEL_SQL,
    "label_agreement": LABEL_AGREEMENT_SQL,
    "label_disagreements": LABEL_DISAGREEMENTS_SQL,
    "equipment_score": EQUIPMENT_SCORE_SQL,
    "score_variants": SCORE_VARIANTS_SQL,
    "join_score_variants": JOIN_SCORE_VARIANTS_SQL,
    "join_scores": JOIN_SCORES_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
    "label_worklist_counts": LABEL_WORKLIST_COUNTS_SQL,
    "score_delta": SCORE_DELTA_SQL,
    "trend_by_year": TREND_BY_YEAR_SQL,
    "trend_by_year_type": TREND_BY_YEAR_TYPE_SQL,
    "sort_by_year": SORT_BY_YEAR_SQL,
    "pooled_correlation": POOLED_CORRELATION_SQL,
    "binned_correlation": BINNED_CORRELATION_SQL,
    "era_correlation_entry": BINNED_CORRELATION_SQL,
    "segment_profile": SEGMENT_PROFILE_SQL,
    "value_frequency": VALUE_FREQUENCY_SQL,
    "distinct_per_feature": DISTINCT_PER_FEATURE_SQL,
    "sort_by_measure": SORT_BY_MEASURE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "sentinel_count": SENTINEL_COUNT_SQL,
    "sentinel_to_null": SENTINEL_TO_NULL_SQL,
    "normalize_drive_train": NORMALIZE_DRIVE_TRAIN_SQL,
    "normalize_body_frame": NORMALIZE_BODY_FRAME_SQL,
    "extract_first_int": EXTRACT_FIRST_INT_SQL,
    "model_features": MODEL_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "clean_load": SPLIT_ENTITY_TABLE_SQL,
    "score_build": EQUIPMENT_SCORE_SQL,
    "cache_validate": CACHE_VALIDATE_SQL,
}
