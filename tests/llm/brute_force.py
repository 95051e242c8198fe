"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        if words := split_normalized_words(text):
            for window in windows(words, min(10, len(words))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    sizes = set(map(len, item_ids_by_window))
    result = []
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return result


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 5))
    repeated = {
        start + n
        for start, window in enumerate(windows(words, 5))
        if counts[window] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def evaluate_url(url: str | None, rules: list[tuple]) -> tuple:
    """Match a URL against (verdict, host, path) rules and return its host, path, matching rule and verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, default=(0, 0, None, "allow" if host else "block"))[2:],
    )


def find_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = split_on_whitespace(lower(text))
    return frozenset(windows(words, min(size, len(words))) if words else ())


def find_similar_pairs(
    shingle_sets: set[frozenset], min_pct: int
) -> list[tuple[frozenset, frozenset]]:
    return [
        (left, right)
        for left, right in combinations(sorted(filter(None, shingle_sets), key=len), 2)
        if 100 * len(left) >= min_pct * len(right)
        and 100 * (overlap := len(left & right))
        >= min_pct * (len(left) + len(right) - overlap)
    ]


def components(docs: list[tuple], size: int, min_pct: int) -> list[tuple]:
    """Return each document's id, distinct shingle count and the smallest id in its connected component."""
    shingle_sets = [shingle_set(text, size) for _, text in docs]
    labels = {shingles: label for label, shingles in enumerate(set(shingle_sets))}
    for left, right in find_similar_pairs(set(shingle_sets), min_pct):
        old_label, new_label = labels[left], labels[right]
        labels = {
            shingles: new_label if label == old_label else label
            for shingles, label in labels.items()
        }
    min_id_by_label: dict[int, int] = {}
    for (doc_id, _), shingles in zip(docs, shingle_sets):
        if doc_id is not None:
            min_id_by_label[labels[shingles]] = min(
                doc_id, min_id_by_label.get(labels[shingles], doc_id)
            )
    return [
        (
            doc_id,
            len(shingles),
            min_id_by_label.get(labels[shingles]) if shingles else doc_id,
        )
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]
