"""A small edge-case dataset covering ties, duplicates, orphaned references and nulls.

Values are drawn from low-cardinality domains to force collisions, and the data is skewed so that
one item accounts for a third of all rows. All content, including the corrupt files, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rightsledger.schema import (
    ENTRY_COLUMNS,
    EXPORT_TYPES,
    ITEM_COLUMNS,
    REVIEW_CLASSES,
)
from tests.raw_files import workbook
from tests.support import write_dataset

MAPPING = {
    "Physics": "SCI",
    "PHYSICS": "ENG",
    "Théorie": "ART",
    "Law, Ethics & Co": "a/b: c",
    "Guests": "",
    "Pilot": None,
    "Retired": "Unmapped",
}
FACULTIES = ["SCI", "ART", "ENG", "Unmapped", "", None]
DAYS = [
    date(2024, 8, 31),
    date(2024, 9, 1),
    date(2024, 11, 18),
    date(2025, 1, 6),
    date(2025, 2, 1),
]
TYPED_STATUSES = ["Done"] * 6 + [
    " Done ",
    "done",
    "Done\xa0",
    "ToDo",
    "To Do",
    "not checked",
]
TYPED_STATUSES += ["InProgress", " In Progress", "", " ", None]
COLUMN_VALUES = {
    "period": [
        "2023-2A",
        "2023-3",
        "2023-SEM2",
        "2024-1A",
        "2024-1B",
        "2024-2B",
        "2024-JAAR",
    ]
    + ["2025-1A", "2026-2B", "0999-1A", "2024-1A\n", "2024-1a", "2024-", "", None],
    "department": [*MAPPING, "physics ", "The\u0301orie", "Unlisted", "", None],
    "course_code": [f"C{number}" for number in range(12)] + ["", None],
    "title": ["Notes", " notes ", "=1+1", 'a, "b"\r\nc <&>', "概要 😀", "-", "", None],
    "classification": ["lange overname", "lange overname", "open access", "", None],
    "ml_prediction": ["open access", " open access", "", None],
    "manual_classification": [
        *REVIEW_CLASSES[:2],
        " lange overname",
        "?",
        "",
        None,
        None,
    ],
    "status": ["Published", "Deleted", "deleted", None],
    "isbn": [f"x{number}" for number in range(12)] + [" X1", "", " ", None, None, None],
    "doi": [f"x{number}" for number in range(40)] + ["", None] * 10,
}
VALUES_BY_TYPE = {
    "string": ["a", "A ", "", None],
    "bigint": [0, -3, 12, 10**17, None],
    "date": [*DAYS[:3], None],
    "boolean": [True, False, None],
}

# Export 3 is empty, 5 arrived late, 4 and 6 share a date, and 7 and 8 share a timestamp.
EXPORTS = [
    (1, "export_31_08_2024.xlsx", datetime(2024, 8, 31, 23, 59)),
    (2, "export_31_02_2024.xlsx", datetime(2024, 9, 1)),
    (3, "export_01_10_2024.csv", datetime(2024, 10, 1, 9)),
    (4, "export_01_03_2025.xlsx", datetime(2024, 11, 18, 9)),
    (5, "late.xlsx", datetime(2024, 10, 21, 9)),
    (6, "export_01_03_2025.xlsx", datetime(2024, 11, 18, 15)),
    (7, "export_06_01_2025.xlsx", datetime(2025, 1, 6, 9)),
    (8, "export_07_04_2025.XLSX", datetime(2025, 1, 6, 9)),
]
MAPPING_REVISIONS = [
    '{"Physics": "ART", "Physics": "ENG", "Th\\u00e9orie": null, "Guests": "", "": "SCI"}',
    '{"Physics": "SCI",}',
    '{"Physics": 1}',
    ' {\n"a \\"null\\", }": "\\\\", "Physics" : "SCI", "Pilot":null }\n',
    '{"Physics": "SCI"',
    '["Physics"]',
]


def write_edge_case_dataset(folder: Path, seed: int) -> str:
    generator = _DataGenerator(seed)
    return write_dataset(
        folder,
        department_map=[
            {"department": name, "faculty": code} for name, code in MAPPING.items()
        ],
        mapping_revisions=[
            {
                "revision_id": revision_id,
                "saved_at": datetime(2024, 10, 1),
                "body": body,
            }
            for revision_id, body in enumerate(MAPPING_REVISIONS)
        ],
        **generator.exports(),
        **generator.stored_state(),
        **generator.sheets(),
        drop_files=generator.files(_build_inbox_files()),
        review_workbooks=generator.files(generator.returned_contents()),
    )


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.items = {
            key: {n: self.value(n) for n in EXPORT_TYPES} for key in [*range(60), None]
        }

    def value(self, column: str):
        return self.pick(
            COLUMN_VALUES.get(column) or VALUES_BY_TYPE[EXPORT_TYPES[column]]
        )

    def row(self, key: int | None | str = "any") -> dict:
        """Return an item's baseline values, with some columns occasionally resampled."""
        if key == "any":
            key = self.pick(
                [7, self.pick([*self.items]), self.pick([*self.items, None])]
            )
        columns = [
            "last_change",
            "status",
            "classification",
            "manual_classification",
            "title",
        ]
        columns += ["department", self.pick([*EXPORT_TYPES])]
        overrides = {
            name: self.value(name) for name in columns if self.random.random() < 0.15
        }
        return self.items[key] | overrides | {"material_id": key}

    def item(self, key: int | None | str = "any") -> dict:
        metadata = {"retrieved_on": self.pick(DAYS), "faculty": self.pick(FACULTIES)}
        return (
            self.row(key)
            | metadata
            | {"workflow_status": self.pick(["not checked", "ToDo"])}
        )

    def entry(self) -> dict:
        review = {
            "workflow_status": self.pick(TYPED_STATUSES),
            "remarks": self.value("title"),
        }
        if self.random.random() < 0.6:
            review["manual_classification"] = self.pick(
                [*REVIEW_CLASSES[:2], " lange overname"]
            )
        return self.item() | review

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        row_ids = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def exports(self) -> dict[str, list[dict]]:
        mtime = datetime(2025, 1, 10)
        export_ids = [1, 2, 4, 5, 6, 7, 8, 8, 99]
        rows = [self.row() | {"export_id": self.pick(export_ids)} for _ in range(700)]
        return {
            "export_files": [
                {
                    "export_id": key,
                    "file_name": name,
                    "created_at": created,
                    "modified_at": mtime,
                }
                for key, name, created in EXPORTS
            ],
            "export_rows": self.numbered("row_id", [*rows, {"export_id": 8}]),
        }

    def stored_state(self) -> dict[str, list[dict]]:
        history = self.numbered("version_id", [self.item() for _ in range(150)])
        parent_ids = [row["version_id"] for row in history] + [None] * 10 + [9999] * 3
        for row in history:
            row["previous_version"] = self.pick(parent_ids)
        history[0]["previous_version"] = history[0]["version_id"]
        archive = [self.item() for _ in range(40)]
        sheet_names = ["all", "all", "all", "SCI", "ART", "no_faculty_found", ""]
        living_rows = [
            self.entry() | {"sheet_name": self.pick(sheet_names)} for _ in range(200)
        ]
        return {
            "stored_current": [
                self.item(key) for key in self.random.sample(range(60), 35)
            ]
            + [self.item(1) | {"material_id": 1000}],
            "stored_history": history,
            "stored_archive": archive + archive[:5],
            "living_rows": self.numbered("row_id", living_rows),
        }

    def sheets(self) -> dict[str, list[dict]]:
        timestamps = [
            ts - timedelta(days) for _, _, ts in EXPORTS for days in (0, 28, 29)
        ]
        suffixes = [
            ".xlsx",
            "_1.xlsx",
            "_2.xlsx",
            "_01.xlsx",
            f"_{10**20}.xlsx",
            ".XLSX",
            ".txt",
        ]
        files = []
        for sheet_id in range(40):
            faculty = self.pick(["SCI", "ART", "ART", None])
            stem = f"{self.pick([faculty] * 5 + ['~$SCI']) or 'all_items'}_2024-10-01"
            files.append(
                {
                    "sheet_id": sheet_id,
                    "tree": self.pick(["faculties"] * 4 + ["all_items", "elsewhere"]),
                    "faculty": faculty,
                    "folder": self.pick(["a", "a/b"]),
                    "file_name": stem + self.pick(suffixes[:3] + suffixes),
                    "created_at": self.pick(timestamps),
                    "modified_at": self.pick(timestamps),
                }
            )
        rows = [
            self.entry() | {"sheet_id": self.pick([*range(30), 99])} for _ in range(260)
        ]
        return {"sheet_files": files, "sheet_rows": self.numbered("row_id", rows)}

    def files(self, contents: dict[str, bytes]) -> list[dict]:
        timestamps = [datetime(2024, 10, 1, 23), datetime(2024, 10, 2)]
        files = [
            {"file_path": path, "content": content}
            | {
                "created_at": self.pick(timestamps),
                "modified_at": self.pick(timestamps),
            }
            for path, content in contents.items()
        ]
        return self.numbered("file_id", files)

    def returned_contents(self) -> dict[str, bytes]:
        def make_sheet_cells(columns, count=25):
            rows = [self.entry() for _ in range(count)]
            for row in rows[::4]:
                row["material_id"] = self.pick(["7", "-7", -7, 7.0, 7.5, "ID 7"])
            return [
                [],
                list(columns),
                *([row.get(name) for name in columns] for row in rows),
            ]

        def make_review_xlsx(
            entry_columns=ENTRY_COLUMNS, complete_columns=ITEM_COLUMNS, count=25
        ):
            entry_cells = make_sheet_cells(entry_columns, count)
            return workbook(
                {
                    "Data entry": entry_cells,
                    "Complete data": make_sheet_cells(complete_columns),
                }
            )

        valid_xlsx = make_review_xlsx()
        return {
            "faculties/SCI/a.xlsx": valid_xlsx,
            "faculties/SCI/a - copy.xlsx": valid_xlsx,
            "faculties/SCI/cut.xlsx": valid_xlsx[:-40],
            "faculties/ART/reordered.bin": make_review_xlsx(
                [*reversed(ENTRY_COLUMNS), "note", "note"]
            ),
            "faculties/ART/renamed.xlsx": make_review_xlsx(
                ["URL", *ENTRY_COLUMNS[1:], "title"]
            ),
            "faculties/ART/header only.xlsx": make_review_xlsx(count=0),
            "faculties/ART/repeated.xlsx": make_review_xlsx(
                complete_columns=[*ITEM_COLUMNS, "period"]
            ),
            "faculties/ART/narrow.xlsx": make_review_xlsx(
                complete_columns=["title", "material_id"]
            ),
            "faculties/ART/no entry.xlsx": workbook(
                {"Complete data": make_sheet_cells(ITEM_COLUMNS)}
            ),
            "faculties/ART/blank.xlsx": workbook(
                {"Data entry": [], "Complete data": []}
            ),
        }


def _build_inbox_files() -> dict[str, bytes]:
    headers = [
        "Title",
        "Material ID",
        "Department",
        "Last change",
        "In collection",
        "#Pages",
    ]
    headers += ["", "Vol. No", "# Words", "Pages * Students"]
    rows = [
        ['a, "b"\nc\\', 1, "Physics", "2024-02-29", True, 12, "x", "1", "2", -3],
        ["-", "2", "Guests", date(2024, 3, 1), "TRUE", 12.5, None, "", "", "1e3"],
        ["NA", "002", "physics", "2023-02-29", "yes", " 1", None, "", "", 1e3],
        ["na", "-3", "None", "2024-1-5", False, "+4", None, "", "", str(2**63)],
        [" x ", -3, "", "45000", "-", "12\n", None, "", "", -(2**63)],
        ["", "ID 4", "Théorie", "0000-01-01", None, "-", None, "", "", 1e30],
        ["é" * 200_000, str(2**63), "Pilot", 10**9, 1, True, None, "", "", "٣"],
        [""] * 10,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([[], headers, *rows[:3], [], *rows[3:]])
    csv_text = buffer.getvalue()
    xlsx_bytes = workbook(
        {"Table": [[], headers, *rows], "Selections": [["Material id"], [9]]}
    )
    return {
        "inbox/a/export_01_10_2024.csv": b"\xef\xbb\xbf" + csv_text.encode(),
        "inbox/a/export_01_10_2024.xlsx": xlsx_bytes,
        "inbox/a/export_31_09_2024.xlsx": xlsx_bytes[:-1000],
        "inbox/a/export_01_10_2024.XLSX": xlsx_bytes,
        "inbox/a/deep/no last newline.csv": b"Status,material id\nDeleted,1\n,",
        "inbox/b/latin.csv": "Material id,Title\n1,é\n".encode("latin-1"),
        "inbox/b/ragged.csv": b"Material id,Title\n1,a\n2,b,c\n",
        "inbox/b/open quote.csv": b'Material id,Title\n1,"a\n',
        "inbox/b/stray quote.csv": b'Material id,Title\n1,a"b\n',
        "inbox/b/old line ends.csv": b"Material id\r1\r",
        "inbox/b/collision.csv": b"Material id,material_ID\n1,1\n",
        "inbox/b/no id.csv": b"Title\na\n",
        "inbox/b/header only.csv": b"Material id\r\n",
        "inbox/b/one column.csv": b'Material id\n""\n\n5\n',
        "inbox/b/blank.xlsx": workbook({"Table": [[""]]}),
        "inbox/c.d/notes": b"Material id\n1\n",
        "zero.csv": b"",
    }
