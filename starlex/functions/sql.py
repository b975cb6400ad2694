"""Helpers for building SQL expression strings: literals, variable bindings and map lookups."""

import json
import zlib
from collections.abc import Iterable, Mapping
from typing import Any

_ENTRIES_PER_BUCKET = 4
# Spark's JSON reader rejects field names of this size or larger.
_MAX_JSON_NAME_BYTES = 50_000


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped against the parser's ``${name}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def constant(value: Any, data_type: str) -> str:
    """Encode nested lists and dicts as one expression that the optimizer can constant-fold."""
    json_text = json.dumps(value, separators=(",", ":"))
    return f"from_json({literal(json_text)}, {literal(data_type)}, map('mode', 'FAILFAST'))"


def bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether a string is in ``choices``. The optimizer converts a long IN list to a hash set."""
    in_list = ", ".join(literal(choice) for choice in sorted(choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a regular expression."""
    anchored_pattern = literal(rf"^(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def map_lookup(key: str, entries: Mapping[str, Any], value_type: str = "string") -> str:
    """Look up the string ``key`` in ``entries``, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are bucketed into many small maps by the CRC32 of their key.
    This makes a lookup constant-time in the number of entries, with no join or shuffle.
    """
    buckets: list[dict[str, Any]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)
    ]
    oversized_entries = []
    for entry_key, value in entries.items():
        if len(entry_key.encode()) < _MAX_JSON_NAME_BYTES:
            buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
        else:
            oversized_entries.append({"key": entry_key, "value": value})
    buckets_expr = constant(buckets, f"array<map<string,{value_type}>>")
    lookup_expr = f"try_element_at({buckets_expr}[int(crc32(binary({key})) % {len(buckets)})], {key})"
    if not oversized_entries:
        return lookup_expr
    oversized_expr = constant(
        oversized_entries, f"array<struct<key:string,value:{value_type}>>"
    )
    return f"coalesce({lookup_expr}, try_element_at(map_from_entries({oversized_expr}), {key}))"
