"""Tests for video frame extraction and ingestion. The corrupt videos are synthetic test data."""

import re
import struct

from curbsight.queries.ingest import ingest_live_video
from curbsight.sources.tables import Table
from curbsight.vision.containers import stills
from tests.support import assert_same_rows, at, make_image, encode_png

CAR_PNG = encode_png(make_image(8, 8, (2, 1, 2, 6, 7))[:, :, ::-1])


def make_avi(interval_seconds, *frames):
    def make_chunk(chunk_id, *parts):
        payload = b"".join(parts)
        return (
            chunk_id
            + struct.pack("<I", len(payload))
            + payload
            + b"\0" * (len(payload) % 2)
        )

    header = make_chunk(
        b"LIST",
        b"hdrl",
        make_chunk(b"avih", struct.pack("<I", interval_seconds * 10**6)),
    )
    movie = make_chunk(
        b"LIST", b"movi", *(make_chunk(b"00dc", frame) for frame in frames)
    )
    return make_chunk(b"RIFF", b"AVI ", header, make_chunk(b"JUNK", b"00dc!"), movie)


def extract_timed_frames(video):
    return [(offset.total_seconds(), frame) for offset, frame in stills(video)]


def test_extracts_frames_from_complete_and_truncated_avi():
    video = make_avi(5, b"odd", b"", b"even")
    assert extract_timed_frames(video) == [(0, b"odd"), (5, b""), (10, b"even")]
    assert extract_timed_frames(video[:-1]) == [(0, b"odd"), (5, b""), (10, b"")]
    assert all(
        len(extract_timed_frames(video[:size])) <= 3 for size in range(len(video))
    )
    assert extract_timed_frames(b"<html>offline</html>") == []


def test_malformed_part_of_multipart_stream_does_not_affect_other_parts():
    part = "--cut\r\nContent-Length: 1\r\nX-Timestamp: {}\r\n\r\n{}\r\n"
    video = "".join(map(part.format, [10, "noon", 12, "inf", 14], "abcde")).encode()
    assert [frame for frame in extract_timed_frames(video) if frame[1]] == [
        (0, b"a"),
        (2, b"c"),
        (4, b"e"),
    ]
    assert len(extract_timed_frames(video)) == 5


def test_frames_are_keyed_by_64_bit_segment_id_and_frame_index(spark, folder, output):
    min_id, max_id = -(2**63), 2**63 - 1
    segments = [(min_id, "a", at(0), make_avi(60, CAR_PNG, CAR_PNG[:-1], CAR_PNG))]
    segments += [(max_id, "a", at(180), make_avi(1, CAR_PNG))]
    folder.land(cameras=[(1, "a")], video_segments=[*segments, (5, "a", at(0), None)])
    ingested_df = folder.run(ingest_live_video, output).drop(
        "camera_id", "labels", "bboxes"
    )
    assert_same_rows(ingested_df, [(min_id, 2, at(120)), (max_id, 0, at(180))])
    quarantined_df = Table(spark, f"{output}/video/set_aside_frames").read()
    assert_same_rows(quarantined_df.select("frame_id.*"), [(min_id, 1), (5, 0)])
