"""Independent reference implementations of the text rules, using the Python standard library."""

import re
from datetime import date, datetime, timedelta

from tests.helpers import read_stored_rows

_TIME = r"(?:[01]\d|2[0-3])(?:(:?)[0-5]\d(?:\1[0-5]\d(?:[.,]\d+)?)?)?"
_DATE_LENGTHS = (7, 8, 10)


def is_blank(text: str | None) -> bool:
    return text is None or not text.strip()


def folded(text: str) -> str:
    return " ".join(text.lower().split())


def int64_or_none(value: int) -> int | None:
    return value if -(2**63) <= value < 2**63 else None


def integer(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[\t-\r 0-9_+-]+", text):
        return None
    try:
        return int64_or_none(int(text))
    except ValueError:
        return None


def _is_iso_date(text: str) -> bool:
    if not re.fullmatch(
        r"\d{4}(-\d\d-\d\d|\d{4}|-W\d\d(-\d)?|W\d\d\d?)", text, re.ASCII
    ):
        return False
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def _is_time_and_offset(text: str) -> bool:
    parts = re.split("[+-]", text)
    return len(parts) <= 2 and all(
        re.fullmatch(_TIME, part, re.ASCII) for part in parts
    )


def is_iso(text: str | None) -> bool:
    text = (text or "").replace("Z", "+00:00")
    return _is_iso_date(text) or any(
        _is_iso_date(text[:length]) and _is_time_and_offset(text[length + 1 :])
        for length in _DATE_LENGTHS
    )


def _parse_timestamp(text: str | None) -> datetime | None:
    strict_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-](0\d|1[0-4]):\d\d)?)?"
    )
    if not is_iso(text) or not re.fullmatch(strict_pattern, text, re.ASCII):
        return None
    return datetime.fromisoformat(re.sub(r"\.\d+", "", text).replace("Z", "+00:00"))


def wall_time(text: str | None) -> datetime | None:
    parsed = _parse_timestamp(text)
    return parsed and parsed.replace(tzinfo=None)


def hire_time(text: str | None) -> datetime | None:
    parsed = _parse_timestamp(text)
    return parsed and parsed.replace(tzinfo=None) - (parsed.utcoffset() or timedelta())


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    deletion_indices = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_indices)


def components(edges) -> set[frozenset]:
    """Return the connected components of the graph defined by ``edges``."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    unique_components = {
        id(component): component for component in component_by_node.values()
    }
    return set(map(frozenset, unique_components.values()))


def read_feed_records(data_dir: str) -> set[tuple]:
    return set(read_stored_rows(data_dir, "hire_feed"))


def read_ids(data_dir: str, table_name: str) -> set[int]:
    return {row[0] for row in read_stored_rows(data_dir, table_name)}


def read_hires_with_timestamps(data_dir: str) -> list[tuple]:
    """Return stored hires with the datetime string parsed, skipping rows that fail to parse."""
    return [
        (id_, name, hired_at, department_id, job_id)
        for id_, name, text, department_id, job_id in read_stored_rows(
            data_dir, "hired_employees"
        )
        if (hired_at := hire_time(text))
    ]
