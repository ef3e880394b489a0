"""Shared SQL subqueries in the DuckDB dialect."""

from collections.abc import Iterable

from curbsight.schemas import TARGET_CLASSES


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each value as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def union_each(template: str, values: Iterable[object]) -> str:
    """Format a query template with each value and combine the queries with UNION ALL."""
    return format_each(template, values, " UNION ALL ")


def format_json(json_expr: str) -> str:
    """Return a SQL expression that serializes a JSON value in the results table's format."""
    return f"""replace(replace(json({json_expr})::VARCHAR, ',', ', '), '":', '": ')"""


TARGET_CLASSES_SQL = "(" + format_each("'{0}'", TARGET_CLASSES) + ")"

# All results, with one count column per class (null if the class is absent).
WIDE_RESULTS = f"""(
    SELECT id, camera_id, created_at, hour(created_at)::INT AS hour, day(created_at)::INT AS day,
           {format_each("(labels->>'{0}')::INT AS {0}", TARGET_CLASSES)}
    FROM results)"""

# Results with a non-null camera_id and valid labels JSON. Absent classes default to 0.
COUNTED_RESULTS = f"""(
    SELECT id, camera_id, created_at, hour(created_at)::INT AS hour,
           {format_each("coalesce(try(labels->>'{0}')::INT, 0) AS {0}", TARGET_CLASSES)},
           car::BIGINT + motorcycle + bus + truck AS vehicles
    FROM results WHERE camera_id IS NOT NULL AND json_valid(labels))"""

# One row per bounding box, from results with valid bboxes JSON.
STORED_BOXES = """(
    SELECT id, camera_id, label, box_idx, box[1] AS x1, box[2] AS y1, box[3] AS x2, box[4] AS y2
    FROM (
        SELECT id, camera_id, entry.key AS label, unnest(entry.value) AS box,
               generate_subscripts(entry.value, 1)::INT - 1 AS box_idx
        FROM (
            SELECT id, camera_id,
                   unnest(map_entries(try(bboxes::JSON::MAP(VARCHAR, INT[][])))) AS entry
            FROM results WHERE json_valid(bboxes))))"""

# Deduplicated ingest records, with one count column per class and labels and bboxes as JSON.
DISTINCT_RECORDS = f"""(
    SELECT DISTINCT record_id, camera_id, captured_at, hour(captured_at)::INT AS hour,
           {format_each("map_from_entries(r.labels)['{0}'] AS {0}", TARGET_CLASSES)},
           {format_json("to_json(map_from_entries(r.labels))")} AS labels,
           {format_json("to_json(map_from_entries(r.bboxes))")} AS bboxes
    FROM new_results r)"""

ACTIVE_CAMERAS = "(SELECT * FROM cameras QUALIFY id = max(id) OVER (PARTITION BY url))"

IS_VALID_CROP = """(crop_list IS NULL OR coalesce(
    len(crop_list) = 4 AND crop_list[3] > crop_list[1] AND crop_list[4] > crop_list[2], false))"""

TIMESTAMP_FORMAT = "'%Y-%m-%d_%H-%M-%S'"
