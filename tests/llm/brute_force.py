"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def find_near_duplicate_groups(texts: Texts, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and groups[left_id] is not groups[right_id]
        ):
            n_shared = len(left_set & right_set)
            if 100 * n_shared >= threshold_pct * (min_size + max_size - n_shared):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(
        count - 1 for line, count in Counter(lines).items() if words(line)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def remove_repeated_spans(texts: Texts, length: int) -> list[tuple]:
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + length]
        for data in contents.values()
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in contents.items():
        repeated_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                repeated_mask[start : start + length] = True
        spans = [
            list(span)
            for is_repeated, span in groupby(
                range(len(data)), repeated_mask.__getitem__
            )
            if is_repeated
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~repeated_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [(span[0], span[-1] + 1) for span in spans],
                remaining_bytes,
            )
        )
    return results


def tokenize_texts(texts: Texts, tokenizer_file: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return {
        doc_id: tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        + [0]
        for doc_id in sorted(texts)
    }


def token_manifest(texts: Texts, tokenizer_file: str) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, token_ids in tokenize_texts(texts, tokenizer_file).items():
        rows.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
                ),
            )
        )
        offset += len(token_ids)
    return rows


def compute_chat_digests(turns: Iterable[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    rows = []
    for conv_id, conv_turns in conversations.items():
        replies = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        rows.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(replies),
                sha256(replies),
            )
        )
    return rows


def find_contaminated_pairs(
    texts: Texts,
    benchmark_items: Texts,
    window_size: int = 13,
    max_substitutions: int = 2,
) -> set[tuple[int, int]]:
    """Return the overlapping (document id, item id) pairs by checking every alignment of every pair."""
    vocabulary: dict[str, int] = {}

    def tokenize(text: str | None) -> np.ndarray:
        return np.array(
            [
                vocabulary.setdefault(word, len(vocabulary))
                for word in re.findall(r"[^\W_]+", (text or "").lower())
            ]
        )

    pairs = set()
    tokens_by_item = {
        item_id: tokenize(text) for item_id, text in benchmark_items.items()
    }
    for doc_id, text in texts.items():
        doc_tokens = tokenize(text)
        for item_id, item_tokens in tokens_by_item.items():
            ngram_size = min(window_size, len(item_tokens))
            if 7 <= ngram_size <= len(doc_tokens):
                matches = doc_tokens[:, None] == item_tokens
                n_rows, n_columns = (
                    len(doc_tokens) - ngram_size + 1,
                    len(item_tokens) - ngram_size + 1,
                )
                n_matches = sum(
                    matches[
                        offset : offset + n_rows, offset : offset + n_columns
                    ].astype("i1")
                    for offset in range(ngram_size)
                )
                if n_matches.max() >= ngram_size - max_substitutions * (
                    ngram_size == window_size
                ):
                    pairs.add((doc_id, item_id))
    return pairs
