"""Brute-force reference implementations of the corpus transforms."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(sequence, width):
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def shingle_set(sequence, width):
    return set(ngrams(sequence, min(width, len(sequence)))) if sequence else set()


def quality_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    five_grams = ngrams(words, 5)
    counts = Counter(five_grams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(five_grams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_ngrams(texts, width):
    """Map each document ID to the words left after removing previously seen n-grams."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for i, ngram in enumerate(ngrams(words, width)):
            if ngram in seen:
                removed_positions.update(range(i, i + width))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def find_pattern_secrets(text, assign_group=2):
    """Return (kind, start, end) for each match of the three secret regexes, ordered by start."""
    keyword_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    patterns = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            assign_group,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def cluster_near_duplicates(texts, width, threshold):
    """Map each document ID to (shingle count, link count, minimum ID in its cluster)."""
    shingles = {
        doc_id: shingle_set(split_words(ascii_lower(text)), width)
        for doc_id, text in texts.items()
    }
    min_similarity = Fraction(str(threshold))
    link_counts = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        overlap = (
            len(a & b)
            if min(len(a), len(b)) + 1 > threshold * max(len(a), len(b))
            else 0
        )
        if overlap and overlap >= min_similarity * (len(a) + len(b) - overlap):
            link_counts.update([id_a, id_b])
            if clusters[id_a] is not clusters[id_b]:
                merged = clusters[id_a] | clusters[id_b]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), link_counts[doc_id], min(clusters[doc_id]))
        for doc_id in texts
    }


def overlaps(texts, benchmark_items, width):
    """Map each document ID to (word count, matched word positions, sorted benchmark item IDs)."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, text in benchmark_items:
        for ngram in shingle_set(tokenize(text), width):
            ngram_index.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    lengths, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        result[doc_id] = (len(words), sorted(hit_positions), sorted(item_ids))
    return result


def match_url_rule(url, rules):
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path, host = re.split("[?#]", without_scheme[len(host) :])[0], ascii_lower(host)
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
