"""Python reference implementation of the archive jobs, using a character-by-character CSV parser."""

from __future__ import annotations

import io
import zipfile
from collections import defaultdict
from pathlib import Path

from tests.support import to_export_rows, run_crosscheck_query, write_tables


def parse_csv(text: str) -> list[list[str]]:
    records = []
    cells = []
    cell = None
    in_quotes = False
    is_blank_line = True
    pos = 0
    while pos < len(text):
        character, pair = text[pos], text[pos : pos + 2]
        if in_quotes:
            if pair == '""' or character != '"':
                cell += character
            in_quotes = pair == '""' or character != '"'
            pos += pair == '""'
        elif character == "\n" or pair == "\r\n":
            if not is_blank_line:
                records.append([*cells, cell or ""])
            cells = []
            cell = None
            is_blank_line = True
            pos = pos + (pair == "\r\n")
        elif character == ",":
            cells = [*cells, cell or ""]
            cell = None
            is_blank_line = False
        else:
            in_quotes = character == '"' and cell is None
            is_blank_line = False
            cell = "" if in_quotes else (cell or "") + character
        pos += 1
    return records if is_blank_line else [*records, [*cells, cell or ""]]


def open_archive(content: bytes | None) -> tuple[str, list[list[str]]]:
    """Return an archive's validation status and parsed CSV records."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        records = parse_csv(archive.read(archive.namelist()[0]).decode("utf-8-sig"))
    except zipfile.BadZipFile:
        return "not_zip", []
    except IndexError:
        return "empty", []
    except UnicodeDecodeError:
        return "not_utf8", []
    if len(records) < 3:
        return "no_header", records
    return "ok" if {"ResponseID", "ResponseId"} & set(records[0]) else "no_id", records


class ReferencePulls:
    """Compute expected archive job results, staging each usable pull's exports as a separate survey."""

    def __init__(self, archives: list[tuple], data_dir: Path) -> None:
        self.opened = {
            (survey_id, pull_id, use_labels): open_archive(content)
            for pull_id, survey_id, use_labels, _, content in archives
        }
        valid_keys = {key for key, (status, _) in self.opened.items() if status == "ok"}
        self.usable = defaultdict(list)
        rows = []
        for survey_id, pull_id, use_labels in sorted(valid_keys):
            if (survey_id, pull_id, not use_labels) in valid_keys:
                rows += to_export_rows(
                    f"{survey_id}@{pull_id}",
                    use_labels,
                    self.opened[survey_id, pull_id, use_labels][1],
                )
                self.usable[survey_id] += [pull_id] if use_labels else []
        self.folder = write_tables(data_dir, export_rows=rows)

    def rows(self, query_name: str) -> list[dict]:
        """Run a cross-check query over all usable pulls and add `pull_id` to each row."""
        rows = run_crosscheck_query(self.folder, query_name).to_pylist()
        return [
            {
                "pull_id": int(row["SurveyID"].split("@")[1]),
                **row,
                "SurveyID": row["SurveyID"].split("@")[0],
            }
            for row in rows
        ]

    def latest_responses(self) -> list[tuple]:
        """Return long-format responses from each survey's latest usable pull."""
        rows = self.rows("responses_long")
        return [
            tuple(row.values())[1:]
            for row in rows
            if row["pull_id"] == self.usable[row["SurveyID"]][-1]
        ]

    def merged_answers(self) -> list[tuple]:
        """Upsert answers from all usable pulls in order and return the merged rows."""
        answers_by_key = {}
        for row in sorted(self.rows("final_answers"), key=lambda row: row["pull_id"]):
            key = (row["SurveyID"], row["ResponseID"], row["QRecode"])
            pull_id = row["pull_id"]
            answer = row["QID"], row["CQID"], row["NumRespAnswer"], row["TxtRespAnswer"]
            answers_by_key[key] = (
                *key,
                *answer,
                answers_by_key[key][-3] if key in answers_by_key else pull_id,
                pull_id,
                pull_id < self.usable[key[0]][-1],
            )
        return list(answers_by_key.values())

    def verdicts(self) -> list[tuple]:
        """Return each archive's validation status and its column, response and ragged row counts."""
        rows = []
        for (survey_id, pull_id, use_labels), (status, records) in self.opened.items():
            counts = (None, None, None)
            if status == "ok":
                counts = (
                    len(records[0]),
                    len(records) - 3,
                    sum(len(cells) != len(records[0]) for cells in records[3:]),
                )
            rows.append(
                (
                    pull_id,
                    use_labels,
                    survey_id,
                    status,
                    *counts,
                    pull_id in self.usable.get(survey_id, []),
                )
            )
        return rows

    def changes(self) -> list[tuple]:
        """Return response and column changes between the labels exports of consecutive usable pulls."""
        columns_by_pull = defaultdict(set)
        responses_by_pull = defaultdict(lambda: defaultdict(dict))
        rows = []
        for column in self.rows("export_column_map"):
            columns_by_pull[column["pull_id"]].add(column["QRecode"])
        for row in self.rows("final_answers"):
            responses_by_pull[row["pull_id"]][row["ResponseID"]][row["QRecode"]] = row[
                "TxtRespAnswer"
            ]
        for survey_id, pull_ids in self.usable.items():
            for previous_id, current_id in zip(pull_ids, pull_ids[1:]):
                old, new = (
                    {
                        response_id: answers
                        for response_id, answers in responses_by_pull[pull_id].items()
                        if "ResponseID" in answers
                    }
                    for pull_id in (previous_id, current_id)
                )
                common_columns = (
                    columns_by_pull[previous_id] & columns_by_pull[current_id]
                )
                updated_count = sum(
                    any(
                        old[response_id][name] != new[response_id][name]
                        for name in common_columns
                    )
                    for response_id in old.keys() & new.keys()
                )
                counts = (
                    len(new.keys() - old.keys()),
                    len(old.keys() - new.keys()),
                    updated_count,
                )
                rows.append(
                    (
                        survey_id,
                        current_id,
                        previous_id,
                        *counts,
                        sorted(columns_by_pull[current_id] - common_columns),
                        sorted(columns_by_pull[previous_id] - common_columns),
                    )
                )
        return rows

    def outcomes(self, polls: list[tuple]) -> list[tuple]:
        """Return the outcome of each pull that was polled or downloaded."""
        pull_keys = {key[:2] for key in self.opened}
        statuses = {}
        rows = []
        for _, pull_id, survey_id, use_labels, _, payload in sorted(
            polls, key=lambda poll: (poll[4], poll[0])
        ):
            pull_keys.add((survey_id, pull_id))
            if payload and payload["status"] is not None:
                statuses[survey_id, pull_id, use_labels] = payload["status"]
        for survey_id, pull_id in pull_keys:
            export_statuses = statuses.get((survey_id, pull_id, True)), statuses.get(
                (survey_id, pull_id, False)
            )
            if pull_id in self.usable.get(survey_id, []):
                outcome = "loaded"
            elif {"failed", "cancelled"} & set(export_statuses):
                outcome = "failed"
            else:
                outcome = (
                    "bad_download"
                    if set(export_statuses) == {"complete"}
                    else "unfinished"
                )
            is_latest = pull_id == max(
                other_pull_id
                for other_survey_id, other_pull_id in pull_keys
                if other_survey_id == survey_id
            )
            rows.append(
                (
                    survey_id,
                    pull_id,
                    *export_statuses,
                    outcome,
                    is_latest and outcome != "loaded",
                )
            )
        return rows
