"""The data model: table schemas and the object classes that each report covers.

Timestamps are timezone-naive local times. A crop box is (left, top, right, bottom) in pixels,
with exclusive right and bottom bounds.
"""

# Classes retained during ingestion, and the subsets used in reports and charts, in column order.
TARGET_CLASSES = ("person", "car", "motorcycle", "bus", "truck", "boat")
TOTAL_CLASSES = ("person", "car", "motorcycle", "bus", "truck")
HOURLY_CLASSES = ("car", "person", "bus", "truck")
CHART_CLASSES = ("car", "person", "bus")
VEHICLE_CLASSES = ("car", "motorcycle", "bus", "truck")

CORNERS = ("x1", "y1", "x2", "y2")

# Schemas of the ``labels`` and ``bboxes`` JSON columns: counts and bounding boxes by class.
COUNT_MAP = "map<string,int>"
BOX_MAP = "map<string,array<array<int>>>"

_CAMERA_DETAILS = (
    "url string, street string, crop_list array<int>, latitude double, longitude double"
)

TABLES = {
    "cameras": f"id bigint, {_CAMERA_DETAILS}",
    "results": (
        "id bigint, camera_id bigint, created_at timestamp_ntz, labels string, bboxes string, "
        "image binary"
    ),
    "frames": (
        "frame_id bigint, camera_id bigint, captured_at timestamp_ntz, height int, width int, "
        "n_channels int, data binary"
    ),
    "detections": (
        "frame_id bigint, camera_id bigint, det_idx int, class_id bigint, "
        "x1 double, y1 double, x2 double, y2 double"
    ),
    "object_classes": "class_id bigint, label string",
    "new_results": (
        "record_id bigint, camera_id bigint, captured_at timestamp_ntz, "
        "labels array<struct<label:string,n:int>>, "
        "bboxes array<struct<label:string,boxes:array<array<int>>>>"
    ),
    "new_cameras": f"request_id bigint, {_CAMERA_DETAILS}",
    "delete_requests": (
        "request_id bigint, applies_to string, url string, camera_id bigint, result_id bigint"
    ),
    "result_logs": "file_path string, file_text string",
    "frame_files": "file_path string, file_bytes binary",
    "camera_configs": "file_path string, modified_at timestamp_ntz, file_text string",
    "video_segments": "segment_id bigint, url string, started_at timestamp_ntz, video binary",
    "new_scenes": (
        "scene_id bigint, camera_id bigint, created_at timestamp_ntz, labels string, bboxes string"
    ),
}
