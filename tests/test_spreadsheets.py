"""Test spreadsheet jobs on synthetic workbooks with known cell values."""

import io
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest

from tests import awkward_rows
from tests.awkward_rows import START_TIME
from tests.files import xlsx
from tests.tables import add_rows
from tillgate import schemas
from tillgate.plans import preparation

PURCHASES_PATH = "data/north/1/customer_transactions.xlsx"
PROFILES_PATH = "data/north/1/customer_social_profiles.xlsx"

PURCHASE_SHEET = xlsx(
    [
        [
            "note",
            "purchase_date",
            "transaction_id",
            "purchase_amount",
            "product_category",
        ]
        + ["customer_id_legacy", "transaction_id", "Customer_Rating"],
        [None, 45658, 2**53 + 1, "12", ("s", "<v>0</v>"), ("n", "<v>7.0</v>"), 9, 4.5],
        [],
        ["", ("s", "<v>1</v>")],
        ["only a note"],
        [None, 45658.75, 3, 12.5, 42, ("n", "<v>1E3</v>")],
        [
            None,
            " 31.02.2025",
            4,
            ("b", "<v>1</v>"),
            ("str", "<f>A1</f><v>Toys</v>"),
            1e30,
        ],
        [None, 1e12, 5, -3, ("e", "<v>#N/A</v>")],
    ],
    shared=[
        "<r><rPr><b/></rPr><t>Gar</t></r><r><t>den</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ],
)
PROFILE_SHEET = xlsx(
    [
        schemas.PROFILE.names,
        [" A7\n& ü ", "Chattlo", 10, 2, "POSITIVE"],
        [7, "Newcomer", None, "high", ("inlineStr", "<is><t>a_x000D_b</t></is>")],
        ["A52", None, 3],
    ]
)
UPLOADS = [
    (PURCHASES_PATH, PURCHASE_SHEET),
    (PROFILES_PATH, PROFILE_SHEET),
    (PROFILES_PATH, xlsx([schemas.PROFILE.names])),
    (PROFILES_PATH, xlsx([[], schemas.PROFILE.names])),
    ("data/north/1/Customer_transactions.xlsx", PURCHASE_SHEET),
    # Synthetic bad inputs: null, empty, non-XLSX and truncated files, plus malformed XML.
    *(
        (PURCHASES_PATH, content)
        for content in (None, b"", b"junk", PURCHASE_SHEET[:-30])
    ),
    (PURCHASES_PATH, xlsx([["transaction_id"], [1], [("n", "<v>")]])),
]
PURCHASE_ROWS = [
    (2, 7, 2**53 + 1, None, "2025-01-01", "Garden", None),
    (5, None, None, None, None, None, None),
    (6, 1000, 3, None, "2025-01-01", None, None),
    (7, None, 4, None, " 31.02.2025", "Toys", None),
    (8, None, 5, -3, None, None, None),
]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    input_dir = awkward_rows.write_tables(tmp_path_factory.mktemp("workbooks"))
    add_rows(
        input_dir,
        "workbook_files",
        [(n, path, START_TIME, c) for n, (path, c) in enumerate(UPLOADS)],
    )
    return input_dir


def test_new_profiles_are_encoded_with_saved_label_dictionary(
    spark, uploads, data_dir, output_dir
):
    preparation.label_dictionary(spark, uploads, output_dir)
    add_rows(
        data_dir, "workbook_files", [(1, PROFILES_PATH, START_TIME, PROFILE_SHEET)]
    )

    assert sorted(
        preparation.encode_with_saved_labels(spark, data_dir, output_dir).collect()
    ) == [
        (1, 2, 1, 2, "Chattlo", "POSITIVE", False),
        (1, 3, None, None, None, None, True),
        (1, 4, None, None, None, None, False),
    ]


def build_workbook(xml_chunks):
    """Build a workbook by streaming XML chunks into its first sheet without buffering them all."""
    template = zipfile.ZipFile(io.BytesIO(xlsx([])))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name in template.namelist():
            with archive.open(name, "w") as part:
                chunks = (
                    map(str.encode, xml_chunks)
                    if "sheet2" in name
                    else [template.read(name)]
                )
                part.writelines(chunks)
    return buffer.getvalue()


def generate_row_xml(row_numbers, footer="</sheetData></worksheet>"):
    header = '<c t="inlineStr"><is><t>transaction_id</t></is></c>'
    yield f'<worksheet><sheetData><row r="1">{header}</row>'
    for index, row_number in enumerate(row_numbers):
        yield f'<row r="{row_number}"><c><v>{index}</v></c></row>'
    yield footer


def test_streams_million_rows_with_bounded_memory():
    # Use a subprocess so peak RSS measures memory usage without tracing overhead.
    script = """
import re, sys
from tillgate.sources.workbooks import TRANSACTION_SHEET, raw_rows
peak = lambda: int(re.search(r"VmHWM:\\s*([0-9]+)", open("/proc/self/status").read())[1]) / 1024
content = sys.stdin.buffer.read()
before = peak()
print(sum(int(row[3][1]) for row in raw_rows(content, TRANSACTION_SHEET)), peak() - before)
"""
    if not Path("/proc/self/status").exists():
        pytest.skip("The peak size of a process is read from /proc")
    content = build_workbook(generate_row_xml(range(2, 1_000_002)))

    command = [sys.executable, "-c", script]
    repo_root = Path(__file__).parents[1]
    total, rss_increase_mb = subprocess.check_output(
        command, input=content, cwd=repo_root
    ).split()

    assert int(total) == sum(range(1_000_000))
    assert float(rss_increase_mb) < 20
