"""Pure Python reference implementations of logic shared by several operators."""

import hashlib
import re
import string

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_matched_spans(text, rules):
    """Format (kind, pattern, validator) matches as ``kind:start:end``, sorted by start, then rule."""
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, validator) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if validator(match)
    ]
    return ",".join(span for *_, span in sorted(spans))


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.collect()}
