"""Small input tables. All names and text are synthetic, and the dirty data is intentional."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from purser.schema import CELLS, HEADERS, ID, INPUT_COLUMNS


def _manifest_fields(kind):
    return [
        (name, pa.int64() if name == ID else pa.string())
        for name in INPUT_COLUMNS[kind]
    ]


_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "passengers_labelled": _manifest_fields("labelled"),
    "passengers_unlabelled": _manifest_fields("unlabelled"),
    "survival_labels": _manifest_fields("labels"),
    "passenger_updates": [
        ("update_id", pa.int64()),
        ("changed_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        *_manifest_fields("labelled"),
    ],
    "manifest_files": [
        ("file_id", pa.int64()),
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("body", pa.string()),
    ],
    "book_lines": [
        ("book_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "documents": [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())],
}

MISSING_MARKERS = [
    None,
    None,
    "",
    " ",
    "nan",
    " NaN ",
    "null",
    "NULL  ",
    "None",
    "none",
]
MISSING_MARKER_LOOKALIKES = ["NAN", "Null", "N/A", "?", "\tnan"]
CELL_CHOICES = {
    "survived": ["0", "1"] * 6 + [" 1 ", "+0", "-0", "01", "2", "-1", "yes", "1.0"],
    "pclass": ["1", "2", "3", "3"] * 3 + ["03", "+2", "3.0", "III", "0", "10", "-4"],
    "name": [
        "Avo, Mr. Bel",
        'avo , Mrs. Cim (Dor "Eli" Fen)',
        "AVO,Miss.Gal",
        "Öhm, the Countess. of (Isk)",
        "Jun, Kel, Dr. Lom",
        "Mab,\t\n Master . Nir\r\nOlo",
        "no comma. here",
        "Pim, no period",
        ", Mr. Qua",
        ' Rud, Mr. Sel \\ "Tov", Urn") ',
        "Vex, . Wyn",
        "Zed, Mr. Zed zed \U0001f6a2",
    ],
    "sex": ["male", "female"] * 4 + [" Female ", "MALE", "m", "\tmale", "É"],
    "age": [
        "0",
        ".5",
        "12.99",
        "13",
        "17.99",
        "18",
        "28.",
        "2.8E1",
        "59.99",
        "60",
        "-1",
        "199",
    ]
    + ["28 yrs", "1e999", "0x1p3", "5d", "7\n"],
    "sibsp": ["0", "0", "1", "2", "4", "-1", "two", "2147483647", "2147483648"],
    "parch": ["0", "0", "0", "1", "2", "1+", "-", "٣"],
    "ticket": [
        "CHARTER 40",
        " charter 40",
        "CHARTER 40",
        "A1",
        "LINE",
        *map(str, range(100, 140)),
    ],
    "fare": [
        "0",
        "-0",
        "7.925",
        "7.925",
        "9.99",
        "10",
        "1.250E+01",
        "49.99",
        "50",
        "-3",
        "9100",
    ]
    + ["7,25", "inf", "-Infinity", "free"],
    "cabin": [
        "G900",
        "g900 ",
        " C3",
        "Unknown",
        "F",
        "F G7",
        "A1",
        "\U0001f6a2 1",
        "B1\tB2",
    ]
    + [f"B{number} b{number + 1}" for number in range(1, 30)],
    "embarked": ["H", "H", "H", "K", "V", "h", " K ", "Hovrath", "ö"],
}
SAMPLE_LINES = [
    "",
    "   ",
    "* * * -- !?",
    "Don't stop: it's well-known, x_1 and 42.",
    "the The THE the\tthe",
    "café cafe\u0301 naïve Straße",
    "no\u00a0break thin\u2009space zero\u200bwidth unit\x1fsep next\x85line bell\x07ring",
    "ΟΔΟΣ Мир 船客 \U0001f6a2 \U00010400b",
    "İstanbul \u212aelvin ½ Ⅷ",
    "a b c d e f g h i j k l m n o p q r s t u v w x y z aa bb cc dd ee ff",
    "long" * 3000,
]


def passenger(passenger_id, **cells):
    """Build a raw passenger record from default values, overridden by `cells`."""
    defaults = ("0", "3", "Avo, Mr. Bel", "male", "30", "0", "0", "100", "8", None, "H")
    return {ID: passenger_id, **dict(zip(CELLS, defaults)), **cells}


def update(update_id, passenger_id, day, **cells):
    """Build an update record for a day in March 2025; `changed_at` is null if `day` is None."""
    changed_at = day and datetime(2025, 3, day)
    timestamps = {"changed_at": changed_at, "received_at": datetime(2025, 3, 31)}
    return {"update_id": update_id, **timestamps, **passenger(passenger_id, **cells)}


def format_csv(columns, rows, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    """Serialize rows as CSV text with a header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow([HEADERS.get(name, name) for name in columns])
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def write_table(path: Path, name: str, rows) -> None:
    """Write rows, given as dicts, as one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name])), path)


def write_data_folder(folder: Path, **tables) -> str:
    """Write every input table to `folder`; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_manifest_files(root: Path, files) -> None:
    """Write each `manifest_files` row as a file in its subfolder of `root`."""
    for file in files:
        (root / file["folder"]).mkdir(parents=True, exist_ok=True)
        (root / file["folder"] / file["file_name"]).write_bytes(file["body"].encode())


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, null markers, invalid values, duplicates and one hot key."""
    rng = random.Random(seed)

    def make_passengers(count, ids):
        def random_cell(name):
            is_missing = rng.random() < (0.7 if name == "cabin" else 0.15)
            return rng.choice(
                MISSING_MARKERS + MISSING_MARKER_LOOKALIKES
                if is_missing
                else CELL_CHOICES[name]
            )

        keys = [*ids, None, None, -7, 5_000_000_000, *[150] * (len(ids) // 8)]
        rows = [
            {ID: rng.choice(keys), **{c: random_cell(c) for c in CELLS}}
            for _ in range(count)
        ]
        return rows + rows[: count // 20] + [dict.fromkeys(HEADERS)]

    updates = []
    for update_id, row in enumerate(make_passengers(120, range(100, 400, 3))):
        changed_at = datetime(2025, 3, 1) + timedelta(hours=12 * rng.randrange(8))
        delay = timedelta(seconds=rng.choice([-5, 60, 86_400, 86_401, 900_000]))
        timestamps = {"changed_at": changed_at if update_id % 9 else None}
        updates.append(
            {
                "update_id": update_id,
                "received_at": changed_at + delay,
                **timestamps,
                **row,
            }
        )

    lines = [
        (book_id, rng.choice(SAMPLE_LINES))
        for book_id in (1, 1, 1, 2, 3)
        for _ in range(12)
    ]
    lines += [(4, ""), (4, "..."), (5, "alone")]
    texts = [
        ("en", "\n".join(SAMPLE_LINES)),
        ("en", None),
        ("EN", "one"),
        (None, SAMPLE_LINES[3]),
        ("de", None),
    ]
    return {
        "passengers_labelled": make_passengers(260, range(1, 200)),
        "passengers_unlabelled": make_passengers(140, range(190, 300)),
        "survival_labels": make_passengers(140, range(180, 310)),
        "passenger_updates": rng.sample(updates + updates[:10] + updates[:1] * 40, 177),
        "manifest_files": _make_edge_case_files(
            lambda count: make_passengers(count, range(1, 60))
        ),
        "book_lines": [
            {"book_id": book_id, "line_no": line_no, "line": line}
            for line_no, (book_id, line) in enumerate(lines, start=1)
        ],
        "documents": [
            {"doc_id": doc_id, "lang": lang, "text": text}
            for doc_id, (lang, text) in enumerate(texts + texts[:1])
        ],
    }


def _make_edge_case_files(make_passengers):
    files = [
        ("elsewhere", format_csv(INPUT_COLUMNS["labelled"], make_passengers(2))),
        ("Labels", ""),
    ]
    for folder, columns in INPUT_COLUMNS.items():
        base_csv = format_csv(columns, make_passengers(8))
        header, _, data_lines = base_csv.partition("\n")
        edge_case_id_rows = [
            passenger(raw_id) for raw_id in (" +12 ", "1.0", "x", "9223372036854775808")
        ]
        bodies = [
            base_csv,
            base_csv,
            format_csv(columns[::-1], make_passengers(6), "\r\n").removesuffix("\r\n"),
            "\ufeff" + format_csv(columns, make_passengers(5), quoting=csv.QUOTE_ALL),
            format_csv(["Remarks", *columns, ID], edge_case_id_rows),
            format_csv(columns[1:-1] or ["Remarks"], make_passengers(3)),
            f"\n\r\n{header.upper()}\n\n{data_lines}\r\n\n",
            f'{header}\n41\n""\n  \n42,1,2,3,4,5,6,7,8,9,10,11,12,13\n',
            header,
            "",
            "\ufeff\r\n",
        ]
        files += [(folder, body) for body in bodies]
    return [
        {
            "file_id": 100 - index,
            "folder": folder,
            "file_name": f"{index}.csv",
            "body": body,
        }
        for index, (folder, body) in enumerate(files)
    ]
