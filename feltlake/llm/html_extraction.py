"""Main-text extraction with a recurrent block labeller (based on Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks. Each block is encoded as a feature vector of its
tag path, hashed words and size, and a bidirectional LSTM labels it using the whole page as context.
Training is weakly supervised: labels are derived from the markup of sampled pages. The markup is
partly masked during training so that the model also learns to classify blocks without it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feltlake.llm.batches import map_texts
from feltlake.llm.html_blocks import PARAGRAPH_TAGS, Block, Element, Page, parse_page
from feltlake.llm.lstm import Example, BiLstm, train
from feltlake.llm.rows import stratified_sample

# Feature vector layout: path flags, size statistics, hashed tag path, hashed words.
_FLAGS = slice(4)
_IN_FURNITURE = 0
_IN_ARTICLE = 2
_BESIDE_ARTICLE = 3
_OF_SECTION, _LINK_SHARE = slice(4, 7), 8
_N_FIGURES = 11
_PATH_BUCKETS = 128
_WORD_BUCKETS = 32
_PATH_FEATURES = slice(_N_FIGURES, _N_FIGURES + _PATH_BUCKETS)
_N_FEATURES = _PATH_FEATURES.stop + _WORD_BUCKETS

# Tags that structure text within the enclosing section without starting a new section.
_TEXT_TAGS = PARAGRAPH_TAGS | set(
    "ul ol li dl dt dd blockquote pre figure figcaption".split()
)

_HIDDEN_SIZE = 16
_PAGES_PER_STEP = 16
_BLOCKS_PER_BATCH = 4096


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 512,
    sample_blocks: int = 200,
    n_steps: int = 300,
) -> BiLstm:
    """Train a block labeller on at most ``sample_pages`` rows of ``page_id`` and ``html``.

    Long pages are downsampled to at most ``sample_blocks`` evenly spaced blocks. With the defaults,
    this caps the training set at 35 MB regardless of page content.
    """

    def encode_examples(html_batch: pa.Array) -> list[list[bytes]]:
        return [
            [
                _encode_labelled_blocks(parse_page(html), sample_blocks)
                for html in html_batch.to_pylist()
            ]
        ]

    with_html = pages.select("page_id", "html").filter("html != ''")
    sample = stratified_sample(with_html, F.lit("page"), sample_pages, "html").select(
        "html"
    )
    encoded = map_texts(sample, "html", encode_examples, "data binary").filter(
        "length(data) > 0"
    )
    matrices = [
        np.frombuffer(row.data, np.float16).reshape(-1, _N_FEATURES + 1)
        for row in sorted(encoded.collect())
    ]
    rng = np.random.default_rng(0)
    return train(
        BiLstm.random(_N_FEATURES, _HIDDEN_SIZE, rng),
        _generate_batches(matrices, rng),
        n_steps,
    )


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_blocks`` and ``n_kept``.

    Character references are decoded, whitespace is collapsed, and the retained blocks are joined
    with single spaces. Null pages and pages with no visible text produce an empty string. Long
    pages are not truncated, and duplicate rows are processed independently. Other columns are
    ignored. Empty input produces an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[list, list, list]:
        page_texts, embeddings = [], []
        for html in html_batch.to_pylist():
            page = parse_page(html)
            page_texts.append([block.text for block in page.blocks])
            embeddings.append(
                np.concatenate(list(map(labeller.embed, _PageLayout(page).vectors())))
            )
        main_texts = [
            [
                text
                for text, probability in zip(block_texts, probabilities)
                if probability >= 0.5
            ]
            for block_texts, probabilities in zip(
                page_texts, labeller.predict(embeddings)
            )
        ]
        return (
            list(map(" ".join, main_texts)),
            list(map(len, page_texts)),
            list(map(len, main_texts)),
        )

    schema = "text string, n_blocks bigint, n_kept bigint"
    return map_texts(
        pages.select("page_id", "url", "html"), "html", extract_batch, schema
    )


class _PageLayout:
    """Per-element tag paths and subtree text statistics derived from a page's DOM tree."""

    def __init__(self, page: Page):
        self._page, self._root = page, page.elements[0]
        self._furniture: set[Element] = set()
        self._content: set[Element] = set()
        self._article: set[Element] = set()
        self._path, self._section = {self._root: 0}, {self._root: self._root}
        self._measure(page.blocks)
        for element in page.elements[1:]:
            parent = element.parent
            self._path[element] = self._path[parent] | sum(
                {_path_bit(n) for n in element.names}
            )
            self._section[element] = (
                self._section[parent] if element.tag in _TEXT_TAGS else element
            )
            if parent in self._furniture or self._is_furniture(element):
                self._furniture.add(element)
            if parent in self._content or element.content_names:
                self._content.add(element)
            if parent in self._article or element.tag == "article":
                self._article.add(element)
        self._measure(
            [block for block in page.blocks if block.element not in self._furniture]
        )
        articles = [e for e in page.elements if e.tag == "article" and self._prose[e]]
        self._lead_article = max(
            (e for e in articles if self._headlines[e] or self._share(e) > 0.3),
            key=lambda e: (self._headlines[e] > 0, self._prose[e]),
            default=None,
        )

    def vectors(self) -> Iterator[np.ndarray]:
        """Yield the feature vectors of all blocks in batches of ``_BLOCKS_PER_BATCH``."""
        blocks = self._page.blocks
        for start in range(0, len(blocks) or 1, _BLOCKS_PER_BATCH):
            yield self.vectors_of(blocks[start : start + _BLOCKS_PER_BATCH])

    def vectors_of(self, blocks: list[Block]) -> np.ndarray:
        dense_features = np.array(list(map(self._figures, blocks))).reshape(
            -1, _N_FIGURES
        )
        paths = (
            self._path[b.element] | _path_bit(f"leaf {b.element.tag}") for b in blocks
        )
        path_bytes = b"".join(path.to_bytes(_PATH_BUCKETS // 8) for path in paths)
        path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8)).reshape(
            -1, _PATH_BUCKETS
        )

        n_words = np.array([block.text.count(" ") + 1 for block in blocks], int)
        words = " ".join(block.text for block in blocks).encode().lower().split()
        buckets = np.fromiter(map(zlib.crc32, words), int, len(words)) % _WORD_BUCKETS
        flat_indices = (
            np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, n_words) + buckets
        )
        counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS)
        term_frequencies = counts.reshape(-1, _WORD_BUCKETS) / (n_words[:, None] + 4)
        return np.hstack(
            [dense_features, path_bits, term_frequencies], dtype=np.float32
        )

    def labels_of(self, blocks: list[Block]) -> list[float]:
        """Derive weak labels from markup: 1 for the article, NaN for an h1 outside it, else 0."""
        main_elements = {self._lead_article or self._prose_holder()}
        for element in self._page.elements:
            if element.parent in main_elements:
                main_elements.add(element)

        def label_block(block: Block) -> float:
            element = block.element
            is_link = block.link_chars > 0.8 * len(block.text)
            if element in self._furniture or (
                is_link and element.tag not in PARAGRAPH_TAGS
            ):
                return 0.0
            return (
                1.0
                if element in main_elements
                else math.nan if element.tag == "h1" else 0.0
            )

        return list(map(label_block, blocks))

    def _measure(self, blocks: list[Block]) -> None:
        """Count the non-link characters and h1 headings in each element's subtree."""
        self._prose, self._headlines = Counter(), Counter()
        for block in blocks:
            self._prose[block.element] += len(block.text) - block.link_chars
            self._headlines[block.element] += block.element.tag == "h1"
        for element in reversed(self._page.elements[1:]):
            if element in self._prose:
                self._prose[element.parent] += self._prose[element]
                self._headlines[element.parent] += self._headlines[element]

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate names, exempting an article's own header and its wrappers."""
        boilerplate_names = element.furniture_names
        if boilerplate_names and self._headlines[element]:
            in_article = element.parent in self._article or element.content_names - {
                "main"
            }
            return not (
                boilerplate_names == {"header"} and in_article
            ) and not self._wraps_article(element)
        return bool(boilerplate_names)

    def _wraps_article(self, element: Element) -> bool:
        return (
            element.tag in ("div", "form", "main", "article")
            and self._share(element) > 0.5
        )

    def _prose_holder(self) -> Element:
        """Find the element that contains most of the non-link text along with its heading."""
        elements = self._page.elements
        parents = {element.parent for element in elements}
        containers = [e for e in elements if e in parents and self._share(e) > 0.6] or [
            self._root
        ]
        ancestors = [
            e for e in containers[-1].lineage() if e.tag not in ("", "html", "body")
        ]
        candidates = [e for e in ancestors if self._headlines[e]] or [
            e for e in ancestors if e.content_names
        ]
        return candidates[0] if candidates else containers[-1]

    def _share(self, element: Element) -> float:
        return self._prose[element] / (self._prose[self._root] + 1)

    def _figures(self, block: Block) -> tuple[float, ...]:
        element = block.element
        section = self._section[block.element]
        return (
            element in self._furniture,
            element in self._content,
            element in self._article,
            self._lead_article is not None and element not in self._article,
            self._headlines[section] > 0,
            self._share(section),
            self._share(section.parent or section),
            math.log1p(min(len(block.text), 2000)) / 4 - 1,
            block.link_chars / len(block.text),
            block.text[-1] in ".!?",
            1.0,
        )


def _path_bit(name: str) -> int:
    return 1 << zlib.crc32(name.encode()) % _PATH_BUCKETS


def _encode_labelled_blocks(page: Page, max_blocks: int) -> bytes:
    layout = _PageLayout(page)
    blocks = page.blocks[:: len(page.blocks) // (max_blocks + 1) + 1]
    matrix = np.column_stack([layout.vectors_of(blocks), layout.labels_of(blocks)])
    return matrix[:max_blocks].astype(np.float16).tobytes()


def _generate_batches(
    matrices: list[np.ndarray], rng: np.random.Generator
) -> Iterator[list[Example]]:
    while matrices:
        yield [
            _augment_page(matrices[i], rng)
            for i in rng.integers(len(matrices), size=_PAGES_PER_STEP)
        ]


def _augment_page(matrix: np.ndarray, rng: np.random.Generator) -> Example:
    """Return a page's features and labels, unchanged or randomly augmented to mimic other sites."""
    matrix = matrix.astype(np.float32)
    draw = rng.random()
    if draw < 0.2:
        matrix = _mask_markup(matrix, rng)
    elif draw < 0.7:
        matrix = _perturb_markup(_perturb_blocks(matrix, rng), rng)
    return matrix[:, :-1], matrix[:, -1]


def _mask_markup(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    matrix[:, _PATH_FEATURES] *= rng.random(_PATH_BUCKETS) < 0.3
    matrix[:, _FLAGS] = 0
    return matrix


def _perturb_blocks(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Drop some blocks and duplicate others as hard negatives (ads or unmarked side content)."""
    repeats = rng.choice(3, len(matrix), p=[0.3, 0.5, 0.2])
    repeats[rng.integers(len(matrix))] = 1
    matrix = np.repeat(matrix, repeats, axis=0)
    for duplicate in (matrix[row] for row in repeats.cumsum()[repeats == 2] - 1):
        if duplicate[_IN_ARTICLE] and rng.random() < 0.5:
            duplicate[[_IN_ARTICLE, _BESIDE_ARTICLE, -1]] = 0, 1, 0
        else:
            duplicate[_IN_FURNITURE], duplicate[-1] = 1, 0
    return matrix


def _perturb_markup(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Add noise to tag paths, raise some blocks' link density, and simulate article subsections."""
    noise = rng.random(matrix[:, _PATH_FEATURES].shape)
    matrix[:, _PATH_FEATURES] = np.where(
        matrix[:, _PATH_FEATURES], noise > 0.2, noise < 0.02
    )
    matrix[:, _LINK_SHARE] = np.maximum(
        matrix[:, _LINK_SHARE], rng.uniform(-1, 0.6, len(matrix))
    )
    is_nested = rng.random(len(matrix)) < 0.4 * matrix[:, _IN_ARTICLE]
    matrix[is_nested, _OF_SECTION] *= rng.uniform(-0.5, 1, (is_nested.sum(), 3)).clip(0)
    return matrix
