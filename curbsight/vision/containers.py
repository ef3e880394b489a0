"""Split video containers into frames. A corrupt frame doesn't shift other indexes or timestamps."""

import re
import struct
from collections.abc import Iterator
from datetime import timedelta

_HEADER = re.compile(rb"([\w-]+): *([^\r]*)")
# IDs of the AVI chunks that contain nested chunks, and of those that contain a video frame.
_LIST_CHUNK_IDS = (b"RIFF", b"LIST")
_FRAME_CHUNK_IDS = (b"00dc", b"00db")


def stills(video: bytes) -> Iterator[tuple[timedelta, bytes]]:
    """Yield ``(time since first frame, frame bytes)`` from an AVI file or a multipart stream."""
    if video[:4] == b"RIFF" and video[8:12] == b"AVI ":
        yield from _iter_avi_frames(video)
    elif boundary := re.match(rb"\s*(--[^\r\n]+\r\n)", video):
        yield from _iter_multipart_frames(video.split(boundary[1])[1:])


def _iter_avi_frames(video: bytes) -> Iterator[tuple[timedelta, bytes]]:
    start = 0
    frame_index = 0
    frame_duration = timedelta()
    while start + 8 <= len(video):
        chunk_id, length = struct.unpack_from("<4sI", video, start)
        if chunk_id in _LIST_CHUNK_IDS:
            start += 12
            continue
        payload = video[start + 8 : start + 8 + length]
        if chunk_id == b"avih":
            frame_duration = timedelta(
                microseconds=int.from_bytes(payload[:4], "little")
            )
        elif chunk_id in _FRAME_CHUNK_IDS:
            yield frame_index * frame_duration, (
                payload if len(payload) == length else b""
            )
            frame_index += 1
        start += 8 + length + length % 2


def _iter_multipart_frames(parts: list[bytes]) -> Iterator[tuple[timedelta, bytes]]:
    """Parse network camera stream parts using their ``Content-Length`` and ``X-Timestamp``."""
    first_timestamp, offset = None, timedelta()
    for part in parts:
        raw_headers, _, body = part.partition(b"\r\n\r\n")
        headers = dict(_HEADER.findall(raw_headers.lower()))
        try:
            timestamp = timedelta(seconds=float(headers[b"x-timestamp"]))
            first_timestamp = timestamp if first_timestamp is None else first_timestamp
            offset = timestamp - first_timestamp
            body = body[: int(headers[b"content-length"])]
        except (KeyError, OverflowError, ValueError):
            body = b""
        yield offset, body
