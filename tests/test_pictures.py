"""Tests for image jobs using lossless round trips and per-pixel reference implementations."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.awkward_rows import MEMBERS, START_TIME
from tests.files import bmp, encode_jpeg, make_noise_image, png, write_tree
from tests.tables import add_rows, assert_same_rows, collect_by_key
from tillgate.functions import pixels
from tillgate.operators.enrolment import IMAGE_FEATURES
from tillgate.operators.images import FACE_INPUTS, MEAN_COLUMNS, STAT_COLUMNS
from tillgate.plans import enrolment, pictures, steps
from tillgate.workspace import Workspace

PATH = "images/member_1/neutral.png"
RGB = make_noise_image(11, 7)
RGBA = make_noise_image(6, 9, 4)
GREY = make_noise_image(7, 5, 1)
PALETTE = make_noise_image(1, 256)[0]
SQUARE = make_noise_image(128, 128, seed=1)
WIDE = make_noise_image(20, 300, seed=2)
WHITE_PIXEL = np.full((1, 1, 3), 255, np.uint8)

# Pairs of (encoded file, expected decoded pixels).
VALID_IMAGES = [
    (png(RGB), RGB),
    (png(RGBA), RGBA[..., :3]),
    (png(GREY, extra_chunks=[(b"gAMA", (45455).to_bytes(4))]), GREY.repeat(3, axis=2)),
    (png(RGBA[..., :2]), RGBA[..., :1].repeat(3, axis=2)),
    (png(GREY, PALETTE, [(b"tRNS", bytes(256))]), PALETTE[GREY[..., 0]]),
    (bmp(RGB), RGB),
    (bmp(RGB, top_down=True), RGB),
    (png(WHITE_PIXEL), WHITE_PIXEL),
    (png(SQUARE), SQUARE),
    (png(WIDE), WIDE),
]
# Synthetic data: missing, empty, non-image, truncated and partially overwritten files.
CORRUPT_IMAGES = [
    *(None, b"", b"upload failed"),
    *(png(RGB)[:90], png(RGB)[:-1], bmp(RGB)[:99], bmp(RGB)[:-1]),
    png(RGB)[:90] + bytes(3) + png(RGB)[93:],
]
INVALID_PATHS = [
    "images/member_1/Neutral.png",
    "images//neutral.png",
    "images/member_1/old/neutral.png",
    "images/member_1/neutral.gif",
    "images/member_1/neutral.png\n",
    "my/images/member_1/neutral.png",
]


def digest(rgb):
    return hashlib.sha256(rgb.astype(np.uint8).tobytes()).hexdigest()


def reference_resize(rgb):
    def cubic_kernel(x):
        x = abs(x)
        if x < 1:
            return 1.5 * x**3 - 2.5 * x**2 + 1
        return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0.0

    def resample_rows(image):
        scale, result = len(image) / 128, []
        for i in range(128):
            offsets = (
                (j + 0.5 - (i + 0.5) * scale) / max(1, scale) for j in range(len(image))
            )
            result.append(
                np.average(image, axis=0, weights=list(map(cubic_kernel, offsets)))
            )
        return np.clip(np.floor(np.round(result, 9) + 0.5), 0, 255).astype(int)

    return resample_rows(resample_rows(rgb.swapaxes(0, 1)).swapaxes(0, 1))


def reference_augmentations(rgb):
    height, width, _ = rgb.shape
    cos = math.cos(math.radians(15))
    sin = math.sin(math.radians(15))
    rotated = np.full_like(rgb, 128)
    for y, x in np.ndindex(height, width):
        u, v = x + 0.5 - width / 2, y + 0.5 - height / 2
        column = math.floor(width / 2 + u * cos - v * sin)
        row = math.floor(height / 2 + u * sin + v * cos)
        if 0 <= column < width and 0 <= row < height:
            rotated[y, x] = rgb[row, column]
    luma = (rgb.astype(int) @ [19595, 38470, 7471] + 32768) // 65536
    grey = np.dstack([luma] * 3)
    return {
        "original": rgb,
        "rotated": rotated,
        "flipped": rgb[:, ::-1],
        "grayscale": grey,
    }


def reference_features(rgb):
    channels = rgb.reshape(-1, 3).T
    histogram = [
        np.mean(channel // 16 == bin_index)
        for channel in channels
        for bin_index in range(16)
    ]
    return histogram + [
        stat_fn(channel) for channel in channels for stat_fn in (np.mean, np.std)
    ]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("pictures"))
    files = [
        *((PATH, content) for content, _ in VALID_IMAGES),
        *((PATH, content) for content in CORRUPT_IMAGES),
        *((path, png(RGB)) for path in INVALID_PATHS),
    ]
    add_rows(
        input_dir,
        "face_images",
        [(n, 1, path, START_TIME, c) for n, (path, c) in enumerate(files)],
    )
    add_rows(input_dir, "members", MEMBERS)
    add_rows(input_dir, "capture_sessions", [(1, "member_1", START_TIME, None)])
    return input_dir


def test_scan_decodes_valid_images_and_flags_invalid_ones(spark, uploads, output_dir):
    rows = sorted(pictures.image_scan(spark, uploads, output_dir).collect())

    labels = ("member_1", "neutral")
    assert [tuple(row)[1:] for row in rows] == [
        *((*labels, "ok", *rgb.shape[:2], digest(rgb)) for _, rgb in VALID_IMAGES),
        *((*labels, "unreadable", None, None, None) for _ in CORRUPT_IMAGES),
        *((None, None, "ignored", None, None, None) for _ in INVALID_PATHS),
    ]
    stored = collect_by_key(
        Workspace(spark, output_dir).read("tables", "decoded_pictures"), "image_id"
    )
    assert stored[0].pixels == RGB.tobytes()


def test_resize_matches_bicubic_reference(spark, uploads, output_dir):
    rows = collect_by_key(pictures.image_resize(spark, uploads, output_dir), "image_id")

    stored = collect_by_key(
        Workspace(spark, output_dir).read("tables", "scaled_pictures"), "image_id"
    )
    assert len(rows) == len(VALID_IMAGES)
    for image_id, (_, rgb) in enumerate(VALID_IMAGES):
        resized = reference_resize(rgb)
        rms_gradients = [
            np.sqrt(np.mean(np.diff(resized, axis=axis) ** 2)) for axis in (1, 0)
        ]
        assert stored[image_id].pixels == resized.astype(np.uint8).tobytes()
        assert rows[image_id][1:] == pytest.approx(
            (*rgb.shape[:2], *resized.mean((0, 1)), *rms_gradients)
        )


def test_resize_preserves_solid_colour(spark, data_dir):
    shapes = [(1, 1), (3, 500), (127, 129), (640, 480)]
    colour = (0, 77, 255)
    files = [png(np.full((*shape, 3), colour, np.uint8)) for shape in shapes]
    add_rows(
        data_dir,
        "face_images",
        [(n, 1, PATH, START_TIME, file) for n, file in enumerate(files)],
    )

    resized = pictures.load_enrolment_images(spark, data_dir, 128).collect()

    assert [row.pixels for row in resized] == [bytes(colour) * 128**2] * len(shapes)


def test_banded_decoding_matches_full_image_decoding(
    spark, data_dir, output_dir, monkeypatch
):
    jpeg = encode_jpeg(make_noise_image(5, 2))
    # Synthetic data: the last two files have truncated encoded data.
    files = [
        *(content for content, _ in VALID_IMAGES),
        jpeg,
        jpeg[:-12] + jpeg[-2:],
        png(RGB)[:90],
    ]
    add_rows(
        data_dir,
        "face_images",
        [(n, 1, PATH, START_TIME, file) for n, file in enumerate(files)],
    )
    jobs = (pictures.image_resize, pictures.image_augment, pictures.image_scan)
    expected_dfs = [job(spark, data_dir) for job in jobs]
    monkeypatch.setattr("tillgate.sources.pictures.BAND_PIXELS", 30)

    for job, expected_df in zip(jobs, expected_dfs, strict=True):
        assert_same_rows(job(spark, data_dir, output_dir), expected_df, 0)

    bands = (
        Workspace(spark, output_dir)
        .read("tables", "decoded_pictures")
        .orderBy("top")
        .collect()
    )
    assert [row.top for row in bands if row.image_id == 0] == [0, 4, 8]
    assert sum(row.status == "unreadable" for row in bands) == 2
    for image_id, (_, rgb) in enumerate(VALID_IMAGES):
        assert (
            b"".join(row.pixels for row in bands if row.image_id == image_id)
            == rgb.tobytes()
        )


def test_augment_generates_four_variants(spark, uploads):
    rows = collect_by_key(
        pictures.image_augment(spark, uploads), "image_id", "augmentation"
    )

    assert {key: row.pixel_sha256 for key, row in rows.items()} == {
        (image_id, name): digest(variant)
        for image_id, (_, rgb) in enumerate(VALID_IMAGES)
        for name, variant in reference_augmentations(rgb).items()
    }


@given(*[st.integers(1, 60)] * 3, st.integers(1, 400))
def test_banded_rotation_matches_full_image_rotation(
    height, width, band_rows, strip_pixels
):
    rgb = make_noise_image(height, width)
    planes = pixels.to_planes(height, width, rgb.tobytes())
    patches_by_top = {}

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(pixels, "STRIP_PIXELS", strip_pixels)
        for top in range(0, height, band_rows):
            band = planes[:, top : top + band_rows]
            for strip_top, *patch in pixels.iter_rotated_patches(band, top, height):
                patches_by_top.setdefault(strip_top, []).append(patch)
        full_image = pixels.to_bytes(pixels.rotate(planes))

    merged = b"".join(
        pixels.to_bytes(pixels.merge_patches(patches_by_top[top], width))
        for top in sorted(patches_by_top)
    )
    assert merged == full_image == reference_augmentations(rgb)["rotated"].tobytes()


def test_stored_strips_concatenate_to_full_variants(
    spark, uploads, output_dir, monkeypatch
):
    monkeypatch.setattr("tillgate.sources.pictures.BAND_PIXELS", 900)

    rows = collect_by_key(
        pictures.image_augment(spark, uploads, output_dir), "image_id", "augmentation"
    )

    stored = (
        Workspace(spark, output_dir)
        .read("tables", "picture_variants")
        .sort("top")
        .collect()
    )
    assert len(stored) > len(rows) == 4 * len(VALID_IMAGES)
    for image_id, (_, rgb) in enumerate(VALID_IMAGES):
        for name, variant in reference_augmentations(rgb).items():
            strips = [
                row
                for row in stored
                if (row.image_id, row.augmentation) == (image_id, name)
            ]
            assert (
                b"".join(row.pixels for row in strips)
                == variant.astype(np.uint8).tobytes()
            )
            assert rows[image_id, name].pixel_sha256 == digest(variant)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (steps.image_rotate, "rotated"),
        (steps.image_mirror, "flipped"),
        (steps.image_grayscale, "grayscale"),
    ],
)
def test_single_augmentation_job_matches_reference(spark, uploads, job, name):
    digests = [row.pixel_sha256 for row in sorted(job(spark, uploads).collect())]

    assert digests == [
        digest(reference_augmentations(rgb)[name]) for _, rgb in VALID_IMAGES
    ]


def test_histogram_and_stats_use_original_resolution(spark, uploads):
    bins = collect_by_key(
        pictures.color_histogram(spark, uploads), "image_id", "channel", "bin"
    )
    stats = collect_by_key(pictures.pixel_stats(spark, uploads), "image_id")

    assert len(bins) == 48 * len(stats) == 48 * len(VALID_IMAGES)
    for image_id, (_, rgb) in enumerate(VALID_IMAGES):
        bin_rows = [bins[image_id, channel, n] for channel in "RGB" for n in range(16)]
        actual = [row.share for row in bin_rows] + [
            stats[image_id][name] for name in STAT_COLUMNS
        ]
        assert actual == pytest.approx(reference_features(rgb))
        assert sum(row.pixel_count for row in bin_rows) == rgb.size


def test_feature_job_publishes_quarantines_and_reports(spark, uploads, output_dir):
    enrolment.image_features(spark, uploads, output_dir)
    features_df = enrolment.image_features(spark, uploads, output_dir)

    rows = collect_by_key(features_df, "image_id", "augmentation")
    assert len(rows) == 4 * len(VALID_IMAGES)
    for image_id, (_, rgb) in enumerate(VALID_IMAGES):
        for name, variant in reference_augmentations(reference_resize(rgb)).items():
            row = rows[image_id, name]
            assert (row.member, row.member_name, row.expression) == (
                "member_1",
                "Ona",
                "neutral",
            )
            assert [row[column] for column in FACE_INPUTS] == pytest.approx(
                reference_features(variant)
            )
    workspace = Workspace(spark, output_dir)
    assert_same_rows(
        workspace.read_features("image_features", IMAGE_FEATURES.schema), features_df, 0
    )
    assert workspace.read("quarantine", "face_images").count() == len(CORRUPT_IMAGES)
    counts = workspace.read("reports", "image_features_counts").collect()
    assert [row.row_count for row in counts] == [len(VALID_IMAGES)] * 4
    missing = (
        workspace.read("reports", "missing_face_images")
        .filter("session_id = 1")
        .collect()
    )
    assert sorted(row.kind for row in missing) == ["smiling", "surprised"]


def test_jpeg_scan_decodes_valid_files_and_rejects_truncated_ones(spark, data_dir):
    grey = make_noise_image(3, 4, 1)
    # Luma 100 with red chroma 50 above neutral is approximately RGB (170, 64, 100).
    colour_jpeg = encode_jpeg(np.full((2, 1, 3), (100, 128, 178)))
    # Synthetic data: a file truncated at several offsets, plus other unreadable files.
    corrupt_files = [
        None,
        b"",
        b"junk",
        *(encode_jpeg(grey)[:-num_bytes] for num_bytes in (1, 2, 3, 9, 40, 120)),
    ]
    files = [
        ("images/m/smiling.jpg", content)
        for content in (encode_jpeg(grey), colour_jpeg, *corrupt_files)
    ]
    files.append(("images/m/smiling.png", colour_jpeg))
    add_rows(
        data_dir,
        "phone_photos",
        [(n, path, START_TIME, c) for n, (path, c) in enumerate(files)],
    )

    rows = sorted(pictures.jpeg_scan(spark, data_dir).collect())

    assert [row.status for row in rows] == ["ok"] * 2 + ["unreadable"] * len(
        corrupt_files
    ) + ["ignored"]
    assert rows[0][4:] == pytest.approx((24, 32, *[grey.mean()] * 3))
    assert [rows[1][name] for name in MEAN_COLUMNS] == pytest.approx(
        [170, 64, 100], abs=1
    )
    assert all(row[4:] == (None,) * 5 for row in rows[2:])


def test_extracts_jpeg_features_from_directory_tree(
    spark, data_dir, tmp_path, output_dir
):
    grey = make_noise_image(16, 16, 1)
    files = {
        "member_2/neutral.jpg": encode_jpeg(grey),
        "day 2/images/guest/smiling.jpg": encode_jpeg(grey),
        "member_2/old/neutral.jpg": encode_jpeg(grey),
        "member_2/surprised.jpg": b"junk",
    }
    add_rows(data_dir, "members", MEMBERS)
    photos_dir = write_tree(tmp_path / "phone photos", files)

    features_df = enrolment.jpeg_image_features(spark, data_dir, output_dir, photos_dir)

    rows = collect_by_key(features_df, "member_name", "expression", "augmentation")
    assert {key[:2] for key in rows} == {("member_2", "neutral"), ("guest", "smiling")}
    expected = reference_features(np.kron(grey, np.ones((8, 8, 3), int)))
    assert rows["guest", "smiling", "original"][5:] == pytest.approx(expected)
    [rejected] = (
        Workspace(spark, output_dir).read("quarantine", "phone_photos").collect()
    )
    assert rejected.source_path == "/member_2/surprised.jpg"
