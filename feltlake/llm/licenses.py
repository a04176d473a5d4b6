"""Licence scanning with a generalised suffix automaton built over the words of all templates.

Each text is streamed through the automaton, which yields the longest template match ending at each
word. A full template match is a finding on its own. Long matches are also chained in template
order, so notices are still detected when names are filled in or sentences are modified.
"""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feltlake.llm.batches import ALPHANUMERIC_TABLE, map_texts, split_words
from feltlake.llm.suffix_automaton import ROOT_STATE, SuffixAutomaton

_SCAN_SCHEMA = """n_words bigint, findings array<struct<
    label string, is_base boolean, first_word bigint, end_word bigint,
    template_first bigint, template_end bigint, n_matched bigint, coverage double>>"""


class LicenseTemplate(NamedTuple):
    """Reference text for a licence. If ``is_base`` is set, every occurrence is reported."""

    label: str
    text: str
    is_base: bool = False


class ChainingConfig(NamedTuple):
    """Thresholds for chaining matches: match length, gap size, chain length and coverage."""

    min_match_words: int = 4
    max_gap_words: int = 25
    min_chain_words: int = 20
    min_coverage: float = 0.6


class Finding(NamedTuple):
    """A licence match, with its word spans in the text and template and its matched word count."""

    label: str
    is_base: bool
    first_word: int
    end_word: int
    template_first: int
    template_end: int
    n_matched: int
    coverage: float


BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the mit license", is_base=True),
    LicenseTemplate("apache-2", "apache license version 2", is_base=True),
    LicenseTemplate("cc-by-nc", "cc by nc", is_base=True),
)


def load_standard_templates() -> list[LicenseTemplate]:
    """Return the base templates plus the names, notices and texts in ``license_texts.toml``."""
    texts = tomllib.loads(
        (files(__package__) / "license_texts.toml").read_text("utf-8")
    )
    return [
        *BASE_TEMPLATES,
        *(LicenseTemplate(label, text) for label in texts for text in texts[label]),
    ]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``findings`` (ordered by position) for each row.

    Words are split on non-alphanumeric ASCII characters, A to Z are lowercased, and positions are
    zero-based word offsets. When findings overlap, the one with more matched words is kept, with
    ties broken by label. Base template matches are always kept. Null or empty text has no words or
    findings. Long texts are not truncated, and duplicate rows are scanned independently. Other
    columns are ignored, and empty input produces empty output.
    """
    scanner = _LicenseScanner(
        load_standard_templates() if templates is None else templates, chaining
    )
    return map_texts(
        documents.select("doc_id", "text"), "text", scanner.scan, _SCAN_SCHEMA
    )


class _LicenseScanner:
    """A suffix automaton with an index from each state to its end positions in the templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], chaining: ChainingConfig):
        words = split_words(
            pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC_TABLE
        )
        sequences = [
            words.ids[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])
        ]
        self._templates = templates
        self._chaining = chaining
        self._vocabulary = words.vocabulary
        self._sizes = list(map(len, sequences))
        self._shortest = min([chaining.min_match_words, *filter(None, self._sizes)])
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._places: list[list[tuple[int, int]]] = [[] for _ in automaton.edges]
        for template_id, sequence in enumerate(sequences):
            prefix_state = ROOT_STATE
            for end, word in enumerate(sequence, 1):
                state = prefix_state = automaton.edges[prefix_state][word]
                while state != ROOT_STATE:
                    self._places[state].append((template_id, end))
                    state = automaton.link[state]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Finding]]]:
        """Return the word count and findings for each text.

        An out-of-vocabulary word ends every match, so only runs of known words are scanned.
        """
        words = split_words(texts, ALPHANUMERIC_TABLE)
        symbols = np.array(
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
        )[words.ids]
        # Insert an out-of-vocabulary sentinel before each text and after the last one.
        symbols = np.insert(symbols, words.bounds, -1)
        text_starts = words.bounds + np.arange(1, len(words.bounds) + 1)
        breaks = np.flatnonzero(symbols < 0)
        long_runs = np.flatnonzero(np.diff(breaks) > self._shortest)
        starts = breaks[long_runs] + 1
        ends = breaks[long_runs + 1]
        rows = text_starts.searchsorted(starts, "right") - 1

        matches = [[] for _ in range(len(texts))]
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            matches[row] += self._match(
                symbols[start:end].tolist(), start - int(text_starts[row])
            )
        return np.diff(words.bounds), [
            self._findings(hits) if hits else [] for hits in matches
        ]

    def _match(self, run: list[int], first_word: int) -> Iterator[tuple[int, int, int]]:
        """Yield matching statistics ``(end, length, state)`` that meet the minimum length."""
        state, length = ROOT_STATE, 0
        for end, symbol in enumerate(run, first_word + 1):
            state, length = self._automaton.step(state, length, symbol)
            if length >= self._shortest:
                yield end, length, state

    def _findings(self, matches: list[tuple[int, int, int]]) -> list[Finding]:
        findings, anchors = [], defaultdict(list)
        length_by_end = {end: length for end, length, _ in matches}
        for end, length, state in matches:
            findings += self._whole_templates(end, length, state)
            if (
                length >= self._chaining.min_match_words
                and length_by_end.get(end + 1, 0) <= length
            ):
                for template_id, template_end in self._places[state]:
                    anchors[template_id].append(
                        self._finding(template_id, end, template_end, length)
                    )
        for template_id, template_anchors in anchors.items():
            findings += self._chains(template_anchors, self._sizes[template_id])
        return _drop_overlapping_findings(findings)

    def _whole_templates(self, end: int, length: int, state: int) -> Iterator[Finding]:
        """Yield a finding for each complete template that is a suffix of the match."""
        while state != ROOT_STATE:
            link = self._automaton.link[state]
            link_length = self._automaton.length[link]
            for template_id, size in self._places[state]:
                if size == self._sizes[template_id] and link_length < size <= length:
                    yield self._finding(template_id, end, size, size)
            state, length = link, link_length

    def _chains(self, anchors: list[Finding], template_size: int) -> Iterator[Finding]:
        """Yield the best chain ending at each of a template's anchors if it meets the thresholds."""
        config, active = self._chaining, []
        for anchor in anchors:
            active = [
                c
                for c in active
                if anchor.first_word - c.end_word <= config.max_gap_words
            ]
            best = anchor
            for chain in active:
                advance = (
                    anchor.end_word - chain.end_word,
                    anchor.template_end - chain.template_end,
                )
                n_matched = chain.n_matched + min(anchor.n_matched, *advance)
                within_max_gap = (
                    anchor.template_first - chain.template_end <= config.max_gap_words
                )
                if within_max_gap and min(advance) > 0 and n_matched > best.n_matched:
                    best = chain._replace(
                        end_word=anchor.end_word,
                        template_end=anchor.template_end,
                        n_matched=n_matched,
                        coverage=n_matched / template_size,
                    )
            active.append(best)
            if (
                best.n_matched >= config.min_chain_words
                and best.coverage >= config.min_coverage
            ):
                yield best._replace(is_base=False)

    def _finding(
        self, template_id: int, end: int, template_end: int, length: int
    ) -> Finding:
        label, _, is_base = self._templates[template_id]
        spans = end - length, end, template_end - length, template_end
        return Finding(
            label, is_base, *spans, length, length / self._sizes[template_id]
        )


def _drop_overlapping_findings(findings: Iterable[Finding]) -> list[Finding]:
    """Drop a non-base finding if higher-ranked findings cover more than half of its span."""
    selected, covered = [], set()
    for finding in sorted(
        set(findings), key=lambda f: (-f.n_matched, -f.coverage, -f.is_base, f)
    ):
        span = range(finding.first_word, finding.end_word)
        if finding.is_base or 2 * len(covered.intersection(span)) <= len(span):
            selected.append(finding)
            covered.update(span)
    return sorted(selected, key=lambda finding: finding.first_word)
