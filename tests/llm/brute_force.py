"""Brute-force reference implementations of the corpus operators, using plain Python rows."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import regex
import xxhash
from tokenizers import Tokenizer

from tastemill.llm.tokens import default_tokenizer


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def classify_url(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, False, None, "allow"))[2:]


def benchmark_overlap(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return the word count, matched word count and sorted matching benchmark item ids for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    items_by_ngram, results = defaultdict(set), []
    for item_id, text in items:
        if tokens := tokenize(text):
            for start in range(max(1, len(tokens) - window + 1)):
                items_by_ngram[tokens[start : start + window]].add(item_id)
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= items_by_ngram[tokens[start : start + size]]
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    return [
        *tokenizer(path or default_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(documents: list[tuple], capacity: int = 4096) -> list[tuple]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk),
            zlib.crc32(serialize_token_ids(chunk)),
        )
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in documents)
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def packed_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack chunks one at a time and return the sorted lengths of the packed sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def text_stats(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    is_low_quality = len(tokens) < 50 or 100 * n_repeated_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        is_low_quality,
    )


def quality_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return the keep flag, removed line count, mostly-boilerplate flag and clean text for each (text, host) row."""

    def normalize_line(line):
        return regex.sub(r"[^\p{L}\p{M}]", "", line.lower())

    documents = {(text or "", host) for text, host in rows}
    docs_per_host = Counter(host for _, host in documents)
    line_counts = Counter(
        (host, line)
        for text, host in documents
        for line in set(map(normalize_line, text.split("\n")))
        if line
    )
    results = []
    for text, host in rows:
        lines = (text or "").split("\n")
        removed_lines = [
            line
            for line in lines
            if line_counts[host, normalize_line(line)]
            > max(4, 0.01 * docs_per_host[host])
        ]
        is_mostly_boilerplate = 2 * sum(map(len, removed_lines)) > len(text or "")
        clean_text = text and "\n".join(
            line for line in lines if line not in removed_lines
        )
        results.append(
            (
                not (is_mostly_boilerplate or text_stats(text)[-1]),
                len(removed_lines),
                is_mostly_boilerplate,
                clean_text,
            )
        )
    return results


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + shingle_size])
            for start in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def min_reachable_nodes(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    edges = (
        (src, dst)
        for src in fingerprints
        for dst in fingerprints
        if ((fingerprints[src] ^ fingerprints[dst]) % 2**64).bit_count() <= max_distance
    )
    return min_reachable_nodes(fingerprints, edges)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_substrings(documents: list[tuple], ngram_size: int = 13) -> list[tuple]:
    """Return the id, word count, removed word count and remaining words for each document."""
    seen_ngrams, results = set(), []
    for doc_id, text in sorted(documents):
        tokens = words(text)
        ngrams = [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(ngram_size)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(tokens)
                    if pos not in removed_positions
                ],
            )
        )
        seen_ngrams.update(ngrams)
    return results
