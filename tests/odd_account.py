"""Generate raw tables for an account with edge cases and malformed data.

All data is synthetic, including email addresses and corruption. The random seed determines which
faults occur together.
"""

from __future__ import annotations

import copy
import json
from random import Random

from tests.support import (
    to_export_rows,
    day,
    make_definition,
    make_export,
    make_catalog_page,
    tracker_row,
    zipped,
)

TEXTS = [
    "How was it?",
    "<b>HOW</b> was\u00a0 it?",
    "Your financial plan",
    " &nbsp;a &amp;lt; b &#x1F642;&#233; ",
    "",
    "<SCRIPT>if (1<2) x='</p>'</SCRIPT>Go<!-- <i> -->",
    "1 < 2 & R&D; &bogus; &#0;",
    '{"looks": "like JSON"}',
    '["\\uD83D\\uDE42"]',
    "line\nbreak 🙂",
]
NUMBERS = [
    "1",
    "2",
    "3",
    "3",
    "10",
    "-1",
    "2.5",
    "1e3",
    "1_000",
    "1,200",
    " 7",
    "inf",
    "-0",
    "170",
    "N/A",
    "",
    None,
]
COMMENTS = [
    "No",
    " no ",
    "Très très bien, merci",
    "MERCI beaucoup 🙂",
    'said "fine",\nthen left',
    "NA",
    "  ",
    "",
    "42",
]
TIMES = [
    "2024-03-31 23:59:59",
    "2024-04-01 00:00:00",
    "2024-04-01 01:00:00",
    "2024-04-01 02:00:01",
    "2024-03-10 02:30:00",
    "2024-03-31 23:00:00",
    "2023-12-31 10:00:00",
    "2024-02-30 10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01 10:00:00\n",
    "",
]
METADATA = {
    "StartDate": TIMES,
    "EndDate": TIMES,
    "Finished": ["True", "True", "True", "False", "true", ""],
    "IPAddress": ["10.0.0.1", "10.0.0.1", "10.0.0.2", "NULL"],
    "ExternalDataReference": [
        *(f"P{n}" for n in range(60)),
        "x@mail.example",
        *[""] * 40,
    ],
    "RecipientEmail": [
        *(f"m{n}@mail.example" for n in range(60)),
        " X@Mail.example ",
        " ",
        *[""] * 40,
    ],
    "area": ["coast", " Coast", "hills", " ", "n/a"],
}
# Each entry is (question type, selector, export column suffixes, candidate response values).
QUESTION_TYPES = [
    ("MC", "SAVR", [""], ["1", "2", "3", "9", "2.0", "x", ""]),
    ("MC", "DL", ["", "", "-2-TEXT"], ["1", "2", "10", ""]),
    ("MC", "SAHR", [""], ["1", "2"]),
    (
        "MC",
        "MAVR",
        ["", "-1", "-2", "-10"],
        ["1", "1.0", "1,2", "2,10,x", " 3", "0", ""],
    ),
    ("MC", "NPS", [""], ["0", "6", "7", "9", "10", "11", "9.0", ""]),
    ("Matrix", "Likert", ["-1", "-2", "-3"], ["1", "1", "1", "2", "3", "9", "N/A"]),
    ("TE", "SL", ["-TEXT"], NUMBERS),
    ("TE", "ML", ["_TEXT"], COMMENTS),
    ("Slider", "HBAR", ["-1", "-2"], NUMBERS),
    ("RO", "DND", ["-1", "-2", "-3", "-3"], ["1", "2", "3", ""]),
    (
        "PGR",
        "DragAndDrop",
        ["-1-Group", "-1-Group", "-2-Group", "-1-Rank", "-1-Rank", "-3-Rank"],
        ["0", "1", "2", ""],
    ),
    ("SBS", "SBSMatrix", ["#1-1", "#1-2-1", "#2-1", "#7-1", "#1"], ["1", "2", ""]),
    ("HeatMap", "Image", ["-xyValues-x", "-xyValues-y", "-xyValues-y"], NUMBERS),
]
SURVEYS = [f"SV_{n}" for n in range(12)]


def _maybe_corrupt(
    rng: Random, value: object, *replacements: object, chance: float = 0.15
) -> object:
    return rng.choice(replacements) if rng.random() < chance else value


def _random_id_map(rng: Random, value_factory) -> object:
    entries = {
        key: value_factory()
        for key in rng.sample(["1", "2", "3", "10", "1-2"], rng.randint(2, 5))
    }
    return _maybe_corrupt(rng, entries, [], False, {}, None, list(entries.values()))


def _random_option(rng: Random) -> object:
    extra = rng.choice(
        [
            {},
            {},
            {"Image": {"Display": "sun", "ImageLocation": "IM_1"}},
            {"Note": {"Display": "inner"}},
        ]
    )
    return _maybe_corrupt(
        rng,
        {**extra, "Display": _maybe_corrupt(rng, rng.choice(TEXTS), None, 5, True)},
        [],
        False,
        {},
    )


def _random_condition(rng: Random, depth: int) -> object:
    if depth == 0:
        question_no = rng.randint(1, 15)
        return {
            "QuestionID": _maybe_corrupt(rng, f"QID{question_no}", 7, None),
            "Operator": "NotSelected" if question_no % 5 == 0 else "Selected",
            "ChoiceLocator": f"q://QID{question_no % 4 + 1}/SelectableChoice/{question_no % 3 + 1}",
            "Note": '{"QuestionID":"QID99"}',
        }
    return _maybe_corrupt(
        rng,
        {"0": _random_condition(rng, depth - 1), "Type": "If"},
        [_random_condition(rng, 0)],
    )


def _random_question(rng: Random, question_type: str, selector: str) -> dict:
    def random_options() -> object:
        return _random_id_map(rng, lambda: _random_option(rng))

    def random_nested_question() -> dict:
        text = _maybe_corrupt(rng, rng.choice(TEXTS), None, 3, chance=0.3)
        return {
            "QuestionText": text,
            "Selector": rng.choice(["Likert", "TE", None]),
            "Choices": random_options(),
            "Answers": random_options(),
        }

    limits = _maybe_corrupt(
        rng,
        {"Min": rng.choice(["2", 0, "", "1e1"]), "Max": rng.choice(["10", 2.5, None])},
        [],
    )
    numeric_validation = {"ContentType": "ValidNumber", "ValidNumber": limits}
    optional_fields = {
        "QuestionText_Unsafe": _maybe_corrupt(rng, rng.choice(TEXTS), None),
        "DataExportTag": f"Q{rng.randint(1, 20)}",
        "ChoiceOrder": _maybe_corrupt(
            rng, rng.choices([1, "2", "3", 10, "7", None], k=5), {}, False
        ),
        "RecodeValues": _random_id_map(rng, lambda: rng.choice(["1", 2, "9", None])),
        "VariableNaming": _random_id_map(
            rng, lambda: rng.choice(["low", "high", None])
        ),
        "ChoiceDataExportTags": _random_id_map(rng, lambda: "tag"),
        "AnalyzeChoices": _random_id_map(rng, lambda: False),
        "Labels": random_options(),
        "Groups": ["Keep 🙂", {"a": [1, 2.5]}],
        "Language": _maybe_corrupt(
            rng,
            {
                code: random_nested_question()
                for code in rng.sample(["DE", "de", "FR"], 2)
            },
            [],
        ),
        "DynamicChoices": {
            "Locator": _maybe_corrupt(
                rng, f"q://QID{rng.randint(1, 14)}/Selected", "q://QID1", " q://QID1/x"
            )
        },
        "DynamicChoicesData": rng.choice(
            [[], {"Count": 2}, {"1": {"Display": "carried"}}]
        ),
        "DisplayLogic": _random_condition(rng, rng.choice([1, 2, 14])),
    }
    fields = {
        "QuestionType": question_type,
        "Selector": selector,
        "QuestionText": rng.choice(TEXTS),
        "Choices": random_options(),
        **({"Answers": random_options()} if question_type == "Matrix" else {}),
        **(
            {
                "AdditionalQuestions": {
                    "2": random_nested_question(),
                    "1": random_nested_question(),
                }
            }
            if question_type == "SBS"
            else {}
        ),
        **(
            {"Validation": {"Settings": numeric_validation}} if selector == "SL" else {}
        ),
        **{
            name: value
            for name, value in optional_fields.items()
            if rng.random() < 0.45
        },
    }
    return dict(rng.sample(list(fields.items()), len(fields)))


def _random_flow(rng: Random, depth: int) -> list:
    def random_field() -> dict:
        return {
            "Field": rng.choice(["area", "area", "wave", None]),
            "Type": "Custom",
            "Value": rng.choice(["", "A", None]),
        }

    steps = [
        {"Type": "Block", "ID": f"BL_{rng.randint(0, 4)}"}
        for _ in range(3 if depth == 0 else 1)
    ]
    steps.append(
        {
            "Type": "EmbeddedData",
            "EmbeddedData": _maybe_corrupt(
                rng, [random_field() for _ in range(4)], [], None
            ),
        }
    )
    if rng.random() < 0.8:
        steps.append(
            {
                "Type": rng.choice(["Branch", "Randomizer", None]),
                "Flow": _random_flow(rng, depth + 1),
            }
        )
    return [
        _maybe_corrupt(
            rng, {"FlowID": f"FL_{rng.randint(1, 9)}", **step}, False, chance=0.05
        )
        for step in steps
    ]


def _random_definition(rng: Random, questions: dict) -> str:
    elements = [
        {"Type": "Question", "QuestionID": f"QID{n}"}
        for n in [*range(1, 15), *rng.sample(range(1, 14), 2)]
    ]
    elements = rng.sample(
        [*elements, {"Type": "Page Break"}, {"Type": "Page Break"}], len(elements) + 1
    )
    blocks = {
        f"BL_{n}": {
            "ID": f"BL_{n}",
            "Type": "Standard",
            "Description": _maybe_corrupt(rng, f"Part {n}", None),
            "BlockElements": elements[n::4],
        }
        for n in rng.sample(range(4), 4)
    }
    body = make_definition(
        questions,
        {**blocks, "BL_X": rng.choice([[], False, {"ID": "BL_X"}])},
        _random_flow(rng, 0),
    )
    return json.dumps(
        json.loads(body), ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_exports(rng: Random, num_responses: int) -> dict[bool, list]:
    columns = [
        (name, name.lower(), values)
        for name, values in METADATA.items()
        if rng.random() < 0.95
    ]
    for number, (_, _, suffixes, values) in enumerate(QUESTION_TYPES, start=1):
        for loop_prefix in _maybe_corrupt(rng, [""], ["1_", "2_"]):
            columns += [
                (
                    f"{loop_prefix}Q{number}{suffix}",
                    f"{loop_prefix}QID{number}{suffix}",
                    values,
                )
                for suffix in suffixes
            ]
    columns += [
        (name, "other", COMMENTS) for name in ("Q2.1", "QID20", None, "ResponseID")
    ]
    columns.insert(
        rng.choice([0, 0, 3]),
        (rng.choice(["ResponseID", "ResponseId"]), "_recordId", None),
    )

    source_rows = []
    for number in range(num_responses):
        response_id = _maybe_corrupt(
            rng, f"R_{number}", "R_0", "R_1", "", "NA", chance=0.25
        )
        is_duplicate = source_rows and rng.random() < 0.25
        cells = (
            rng.choice(source_rows)
            if is_duplicate
            else [rng.choice(values or [0]) for *_, values in columns]
        )
        row_length = _maybe_corrupt(rng, len(columns), 9, 20, chance=0.2)
        source_rows.append(
            [
                response_id if column[2] is None else cell
                for column, cell in zip(columns[:row_length], cells)
            ]
        )

    def build_export(use_labels: bool) -> list:
        column_indices = [
            i
            for i, column in enumerate(columns)
            if column[2] is None or rng.random() < 0.96
        ]
        column_indices = _maybe_corrupt(
            rng,
            column_indices,
            rng.sample(column_indices[:-1], len(column_indices) - 1),
        )

        def format_cell(row: list, index: int) -> str | None:
            value = row[index] if index < len(row) else ""
            needs_label = (
                use_labels
                and value in ("1", "2", "9")
                and "TEXT" not in columns[index][1]
            )
            return {"1": "Yes", "2": "No", "9": "No"}[value] if needs_label else value

        responses = [
            [format_cell(row, i) for i in column_indices]
            for row in source_rows
            if rng.random() < 0.93
        ]
        records = make_export(
            [columns[i][:2] for i in column_indices],
            *(
                _maybe_corrupt(rng, cells, cells[:12], [*cells, "extra"])
                for cells in responses
            ),
        )
        malformed_headers = [
            "{'ImportId': ",
            "QID1",
            '{"ImportId": 5}',
            '{"ImportId": "QID1"} x',
            '[{"ImportId": "QID1"}]',
            None,
        ]
        records[2] = [
            _maybe_corrupt(rng, header, *malformed_headers, chance=0.04)
            for header in records[2]
        ]
        return records

    return {use_labels: build_export(use_labels) for use_labels in (True, False)}


def _random_export_rows(rng: Random) -> list[tuple]:
    # Simulate missing data: one (use_labels, record numbers to drop) entry per affected survey.
    missing_records = [
        (True, range(99)),
        (False, range(99)),
        (True, [0]),
        (False, [0]),
        (True, [2]),
        (True, range(3, 99)),
    ]
    rows = []
    for i, survey_id in enumerate([*SURVEYS, "SV_unlisted"]):
        for use_labels, records in _random_exports(
            rng, 0 if i == 6 else 60 if i == 8 else 14
        ).items():
            if i == 7 and use_labels:
                records[0] = [
                    name and name.replace("Response", "V") for name in records[0]
                ]
            dropped_record_nos = (
                missing_records[i][1]
                if i < len(missing_records) and missing_records[i][0] == use_labels
                else []
            )
            rows += [
                row
                for row in to_export_rows(survey_id, use_labels, [*records, None])
                if row[2] not in dropped_record_nos
            ]
    return [(*row[:3], day(rng.random()), row[4]) for row in rows]


def _random_pulls(rng: Random) -> tuple[list[tuple], list[tuple]]:
    invalid_archives = [
        None,
        b"",
        b'{"error": 500}',
        zipped(),
        zipped("é".encode("latin-1")),
        zipped("a\nb"),
        zipped("a\nb\nc"),
    ]
    archives, polls = [], []
    for survey_id in [*SURVEYS[:3], SURVEYS[9], "SV_unlisted"]:
        exports = _random_exports(rng, 8)
        for _ in range(4):
            pull_id = len(archives) + 1
            edited_row = rng.randrange(3, 7)
            renamed_column = rng.randrange(9, 30)
            for use_labels, records in exports.items():
                records[0][renamed_column], records[edited_row][10] = (
                    f"Q{pull_id}_new",
                    rng.choice(NUMBERS),
                )
                zip_bytes = zipped(
                    [
                        cells
                        for i, cells in enumerate(records)
                        if i < 3 or rng.random() < 0.85
                    ]
                )
                archives.append(
                    (
                        pull_id,
                        survey_id,
                        use_labels,
                        day(rng.random()),
                        _maybe_corrupt(
                            rng, zip_bytes, *invalid_archives, zip_bytes[:-30]
                        ),
                    )
                )
                for poll_no in range(rng.randint(0, 4)):
                    status = rng.choice(
                        [
                            "in progress",
                            "complete",
                            "complete",
                            "failed",
                            "cancelled",
                            "Queued",
                            None,
                        ]
                    )
                    payload = {
                        "status": status,
                        "percentComplete": rng.choice([10.0, 99.5, float("nan"), None]),
                        "file": f"f{poll_no}",
                    }
                    request_id = f"ES_{pull_id}_{use_labels}"
                    polls.append(
                        (
                            request_id,
                            pull_id,
                            survey_id,
                            use_labels,
                            day(rng.random()),
                            _maybe_corrupt(rng, payload, None),
                        )
                    )
    return [archive for archive in archives if rng.random() < 0.95], polls


def _random_catalog_pages(rng: Random) -> list[tuple]:
    def random_entry() -> dict:
        fields = {
            "id": rng.choice([*SURVEYS, "SV_without_data", None]),
            "name": rng.choice(["Pilot", "Pilot", " pilot é", None]),
            "isActive": rng.choice([True, True, False, "true", 1]),
            "creationDate": "2023-01-01T00:00:00Z",
            "lastModified": rng.choice(
                [
                    "2023-06-01T00:00:00Z",
                    "2024-06-01T00:00:00Z",
                    "2024-02-30T00:00:00Z",
                    "2024-06-01",
                ]
            ),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    pages = []
    for listing_id in range(14):
        urls = ["list", *(f"list?page={n}" for n in range(rng.choice([0, 1, 2, 11])))]
        for url, next_url in zip(
            urls, [*urls[1:], rng.choice([None, None, urls[0], urls[-1], "list?lost"])]
        ):
            for _ in range(_maybe_corrupt(rng, 1, 0, 2, 2, 2, chance=0.1)):
                valid_body = make_catalog_page(
                    *(random_entry() for _ in range(rng.randint(0, 5))),
                    next_page=next_url,
                )
                body = _maybe_corrupt(
                    rng,
                    valid_body,
                    None,
                    valid_body[:-3],
                    valid_body + "x",
                    '{"result": {"elements": {}}}',
                    chance=0.06,
                )
                pages.append(
                    (len(pages), listing_id, url, day(rng.randint(0, 9) / 2), body)
                )
    return pages


def _random_tracker_rows(rng: Random) -> list[tuple]:
    return [
        tracker_row(
            f"R_{number}",
            end_date=rng.choice(TIMES),
            panel_ref=rng.choice(["T1", "T2", "T3", "NA", None]),
            area=rng.choice(METADATA["area"]),
            q1=rng.choice(["0", "7", "9", "10", "11", " 9", None]),
            q2_1=rng.choice(NUMBERS),
            q3=rng.choice(["Yes", "No", "2", "null"]),
            q5=rng.choice(COMMENTS),
        )
        for number in rng.sample(range(80), 70)
    ]


def generate_edge_case_account(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for each raw table, adding duplicates to tables that allow them."""
    rng = Random(seed)
    invalid_bodies = [
        None,
        '{"meta": {"error": 1}}',
        '{"result": []}',
        '{"result": {"Questions": {"QID1": {',
        '{"result": {}} x',
    ]
    initial_definitions = [("SV_bare", day(70), make_definition([], [], False))]
    refetches = [(-1, "SV_late", day(9), make_definition({"QID1": {}}))]
    for survey_id in [*SURVEYS, "SV_unlisted"]:
        questions = {
            f"QID{n}": _maybe_corrupt(
                rng, _random_question(rng, *spec[:2]), [], chance=0.03
            )
            for n, spec in enumerate(QUESTION_TYPES, 1)
        }
        initial_definitions.append(
            (
                survey_id,
                day(70),
                (
                    rng.choice(invalid_bodies)
                    if survey_id == "SV_10"
                    else _random_definition(rng, questions)
                ),
            )
        )
        for _ in range(rng.randint(0, 2)):
            questions = {
                **copy.deepcopy(questions),
                "QID1": _random_question(rng, "MC", "SAVR"),
            }
            body = _maybe_corrupt(
                rng,
                _random_definition(rng, questions),
                *invalid_bodies,
                make_definition({}),
                initial_definitions[-1][2],
                chance=0.3,
            )
            refetches.append(
                (
                    rng.randrange(10**6),
                    survey_id,
                    day(rng.choice([-9, 70, 91, 91])),
                    body,
                )
            )
    archives, polls = _random_pulls(rng)
    tables_allowing_duplicates = {
        "definition_refetches": refetches,
        "export_archives": archives,
        "export_polls": polls,
        "export_rows": _random_export_rows(rng),
        "tracker_labels": _random_tracker_rows(rng),
        "tracker_codes": _random_tracker_rows(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 8)
        for name, rows in tables_allowing_duplicates.items()
    }
    tables |= {
        "survey_definitions": initial_definitions,
        "catalog_pages": _random_catalog_pages(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
