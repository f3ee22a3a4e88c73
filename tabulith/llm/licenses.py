"""Detect licence notices in documents using conditional compression.

A block of text that contains a template's wording compresses much better with that template as its
zstandard dictionary. At each cue (a keyword match), every template compresses a block of about its own
size, and the templates are ranked by compression saving. Only the top candidates go through the far more
expensive word-level diff. A confirmed notice is masked, and the templates are re-ranked on the remaining text.

The shortest notices save so few bytes that the surrounding text can cancel out the saving, so they are
also checked wherever they appear verbatim. The scan is a single pass over the corpus with no shuffle.
"""

import bisect
import difflib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulith.llm.frames import null_to_empty
from tabulith.llm.license_templates import CUE_PATTERN, SIGNIFICANT_WORDS, TEMPLATES

MIN_AGREEMENT = 0.8
MAX_CANDIDATES = 8

_FINDINGS_SCHEMA = """array<struct<license: string, start: bigint, end: bigint, saving: double, agreement: double,
    differences: array<struct<expected: string, found: string>>>>"""
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Matches a negation within the last three words.
_NEGATION_PATTERN = re.compile(r"\b(?:not|never|no longer)(?: \S*){0,2}$")
_VERBATIM_BYTES = 24
# Templates with at least this many words tolerate inserted clause numbers.
_LIST_WORDS = 50


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = CUE_PATTERN,
    *,
    min_agreement: float = MIN_AGREEMENT,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Add a ``licenses`` column with the licence notices found in ``text``, in order of appearance.

    ``templates`` are (licence, text) pairs, and each text must match the ``cues`` regex. A finding
    has the ``license``; its half-open code point range, ``start`` and ``end``; the compression
    ``saving``, as a fraction of the template's saving on its own text; the word-level ``agreement``,
    from 0 to 1; and the ``differences`` in wording, empty for an exact match. Case, punctuation
    and line breaks are ignored. A notice is rejected if it is negated, or if it differs from the
    template in a number or a significant word. At each cue, the top ``max_candidates`` templates
    by compression saving are compared.

    Each row is scanned independently and in full. Null or empty text has no findings. When findings
    overlap, the one with the most matching words is kept, with ties broken by the highest saving.
    All rows, including duplicates, and all other columns are preserved, except that an existing
    ``licenses`` column is replaced. Empty input returns an empty DataFrame.
    """
    if missing_cues := [
        name for name, text in templates if not re.search(cues, text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue would lead to the templates of {', '.join(missing_cues)}."
        )
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, cues, min_agreement, max_candidates)
        for texts in batches:
            has_cue = pc.match_substring_regex(
                texts, cues, ignore_case=True
            ).to_pylist()
            contents = (
                text.as_buffer().to_pybytes() if hit else b""
                for text, hit in zip(texts, has_cue)
            )
            yield pa.array(
                [
                    scanner.scan(content.decode(errors="replace"))
                    for content in contents
                ],
                findings_type,
            )

    # Mark the UDF nondeterministic so that a filter on the findings does not make Spark evaluate it twice.
    return documents.withColumn(
        "licenses", scan_texts.asNondeterministic()(null_to_empty("text"))
    )


class _Finding(NamedTuple):
    license: str
    start: int
    end: int
    saving: float
    agreement: float
    differences: list[tuple[str, str]]


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _is_significant_word(word: str) -> bool:
    return word in SIGNIFICANT_WORDS or not word.isalpha()


def _encode_words(words: list[str], padding: bytes = b"?") -> bytes:
    """Encode words for compression, with trailing padding because zstandard finds no match in the last bytes."""
    return f" {' '.join(words)} ".encode() + padding * 8


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Create a compressor with an optional raw-content dictionary.

    The negative level disables entropy coding of literals, whose noise would hide a short notice's saving.
    """
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=-1, dict_data=zstd_dict, write_dict_id=False, write_content_size=False
    )


class _Template:
    """A licence text, preprocessed into a compression dictionary and a normalized word list."""

    def __init__(self, license: str, text: str) -> None:
        self.license = license
        self.words = [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]
        self._decisive = set(filter(_is_significant_word, self.words))
        self.text = " ".join(self.words)
        # Number of words to search on each side of a cue. Templates of similar length share a block.
        self.reach = 2 ** (len(self.words) + len(self.words) // 8).bit_length()
        self._compressor = _compressor(_encode_words(self.words, padding=b"\0"))
        encoded = _encode_words(self.words)
        self._best_saving = len(_compressor().compress(encoded)) - len(
            self._compressor.compress(encoded)
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on a block, as a fraction of the template's saving on its own text."""
        return (baseline_size - len(self._compressor.compress(block))) / max(
            self._best_saving, 1
        )

    def promise(self, saving: float) -> float:
        """Return the ranking score: the bytes saved, weighted by their fraction of a full match's saving."""
        return saving * abs(saving) * self._best_saving

    def stands_verbatim(self, block: bytes) -> bool:
        """Return whether this is a very short template that appears verbatim in the block."""
        return len(self.text) <= _VERBATIM_BYTES and f" {self.text} ".encode() in block

    def may_agree(self, vocabulary: set[str], min_agreement: float) -> bool:
        """Return False only if no sequence of words from ``vocabulary`` could match this template."""
        n_shared = sum(word in vocabulary for word in self.words)
        return (
            self._decisive <= vocabulary and n_shared / len(self.words) >= min_agreement
        )

    def changes_terms(self, expected: list[str], found: list[str]) -> bool:
        """Return whether a difference involves a significant word or a number other than a clause number."""
        is_clause_number = (
            len(self.words) >= _LIST_WORDS
            and not expected
            and len(found) == 1
            and found[0].isdigit()
        )
        return not is_clause_number and any(
            map(_is_significant_word, [*expected, *found])
        )

    def compare(
        self, words: list[str]
    ) -> tuple[int, int, int, list[tuple[list[str], list[str]]]]:
        """Align the template with ``words`` around their longest common run.

        Returns the start and end word indices, the number of matching words, and the differences.
        """
        size = len(self.words)
        anchor = difflib.SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        margin = size // 4
        offset = max(0, anchor.b - anchor.a - margin)
        window = words[offset : anchor.b - anchor.a + size + margin]
        opcodes = difflib.SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_opcodes()
        n_matching = 0
        differences = []
        start = 0
        end = len(window)
        for tag, template_start, template_end, doc_start, doc_end in opcodes:
            if tag == "equal":
                n_matching += template_end - template_start
                continue
            # Exclude the document text before and after the notice.
            if template_start == 0:
                start = doc_start = max(doc_start, doc_end - template_end)
            elif template_end == size:
                end = doc_end = min(doc_end, doc_start + size - template_start)
            if template_start < template_end or doc_start < doc_end:
                differences.append(
                    (
                        self.words[template_start:template_end],
                        list(filter(None, window[doc_start:doc_end])),
                    )
                )
        return offset + start, offset + end, n_matching, differences


class _Match(NamedTuple):
    """A confirmed template match in a passage. When matches overlap, the greatest in tuple order is kept."""

    agreeing: int
    saving: float
    agreement: float
    license: str
    first: int
    end: int
    differences: list[tuple[str, str]]


class _Scanner:
    """Scans texts for licence notices by ranking and verifying the templates at each cue."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cues: str,
        min_agreement: float,
        max_candidates: int,
    ) -> None:
        self._templates = [_Template(*template) for template in templates]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._plain = _compressor()
        self._min_agreement = min_agreement
        self._winners = max_candidates
        # Allow for indentation and comment markers, which make a notice longer than its template.
        self._reach = (
            3
            * max((len(template.text) for template in self._templates), default=0)
            // 2
        )

    def scan(self, text: str) -> list[_Finding]:
        """Return the non-overlapping findings in a text, sorted by position."""
        findings = []
        for passage, cue_indices in self._passages(text):
            words = [_normalize_word(word[0]) for word in passage]
            vocabulary = set(words)
            if not any(
                template.may_agree(vocabulary, self._min_agreement)
                for template in self._templates
            ):
                continue
            for cue_index in cue_indices:
                if words[cue_index] and (
                    match := max(self._matches(words, cue_index), default=None)
                ):
                    words[match.first : match.end] = [""] * (match.end - match.first)
                    span = passage[match.first].start(), passage[match.end - 1].end()
                    findings.append(
                        _Finding(
                            match.license,
                            *span,
                            match.saving,
                            match.agreement,
                            match.differences,
                        )
                    )
        return sorted(findings, key=lambda finding: finding.start)

    def _passages(self, text: str) -> Iterator[tuple[list[re.Match], list[int]]]:
        """Yield the words around each group of nearby cues, with the word indices of those cues."""
        cue_groups: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not cue_groups or cue.start() - cue_groups[-1][-1] > 2 * self._reach:
                cue_groups.append([])
            cue_groups[-1].append(cue.start())
        for group in cue_groups:
            passage = list(
                _WORD_PATTERN.finditer(
                    text, max(0, group[0] - self._reach), group[-1] + self._reach
                )
            )
            cue_indices = (
                bisect.bisect_right(passage, start, key=re.Match.end) for start in group
            )
            yield passage, [index for index in cue_indices if index < len(passage)]

    def _matches(self, words: list[str], cue_index: int) -> Iterator[_Match]:
        """Rank all templates by compression saving around a cue, and yield the top candidates' matches."""
        blocks = {
            radius: words[max(0, cue_index - radius) : cue_index + radius]
            for radius in {t.reach for t in self._templates}
        }
        encoded = {radius: _encode_words(block) for radius, block in blocks.items()}
        baseline_sizes = {
            radius: len(self._plain.compress(content))
            for radius, content in encoded.items()
        }
        savings = {
            t: t.saving(encoded[t.reach], baseline_sizes[t.reach])
            for t in self._templates
        }
        for rank, template in enumerate(
            sorted(savings, key=lambda t: -t.promise(savings[t]))
        ):
            is_candidate = rank < self._winners or template.stands_verbatim(
                encoded[template.reach]
            )
            if is_candidate and template.may_agree(
                set(blocks[template.reach]), self._min_agreement
            ):
                yield from self._occurrences(
                    template, savings[template], words, cue_index
                )

    def _occurrences(
        self, template: _Template, saving: float, passage: list[str], cue_index: int
    ) -> Iterator[_Match]:
        """Yield a template's matches at a cue by aligning repeatedly and masking each span once it is checked."""
        offset = max(0, cue_index - template.reach)
        words = passage[offset : cue_index + template.reach]
        while True:
            start, end, n_matching, differences = template.compare(words)
            agreement = n_matching / max(len(template.words), end - start)
            if agreement < self._min_agreement / 2:
                return
            # Trim non-template words from both ends, since they may belong to an adjacent notice.
            positions = [
                offset + i for i in range(start, end) if words[i] in template.words
            ]
            is_changed = any(
                template.changes_terms(*difference) for difference in differences
            )
            is_negated = _NEGATION_PATTERN.search(
                " ".join(passage[max(0, offset + start - 4) : offset + start])
            )
            if (
                agreement >= self._min_agreement
                and start <= cue_index - offset < end
                and not is_changed
                and not is_negated
            ):
                text_diffs = [
                    (" ".join(expected), " ".join(found))
                    for expected, found in differences
                ]
                yield _Match(
                    n_matching,
                    saving,
                    agreement,
                    template.license,
                    positions[0],
                    positions[-1] + 1,
                    text_diffs,
                )
            words[start:end] = [""] * (end - start)
