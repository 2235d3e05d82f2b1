"""Detect licenses mentioned or included in documents using word-level template matching.

Mandatory words must match exactly, which distinguishes near-identical texts with different meanings, such as
a grant with "not" inserted. The scan is a single pass over the texts and needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from clinicmart.llm.license_templates import FRAGMENT, GRANT, TEMPLATES, LicenseTemplate
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.llm.template_automata import TemplateAutomaton, split_words
from clinicmart.llm.workers import map_texts

_MATCH_SCHEMA = "struct<first_word: bigint, words: bigint, label: string, kind: string>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Match the templates against each document's full ``text`` and add the results as columns.

    ``matches`` lists every match by position, with its ``first_word`` (zero-based), its length in ``words``, and
    the template's ``label`` and ``kind``; matches of different templates may overlap. ``licenses`` holds their
    sorted distinct labels, and ``license_share`` is the fraction of the text's ``n_words`` that they cover.
    A grant must match in full; a truncated or modified one is only reported as a fragment.

    Null or empty texts have no words, no matches and a share of 0. Long texts are not truncated. Duplicate rows
    are each scanned, empty input gives empty output, and existing columns with these four names are overwritten.
    """
    scanner = LicenseScanner(templates)
    scan_col = map_texts(
        docs.sparkSession,
        scanner.scan,
        f"n_words bigint, matches array<{_MATCH_SCHEMA}>, license_share double",
    )
    scanned_df = pack_row(docs, scan=scan_col).select("row", "scan.*")
    labelled_df = scanned_df.withColumn(
        "licenses", sort_array(array_distinct("matches.label"))
    )
    return unpack_row(labelled_df, "n_words", "matches", "licenses", "license_share")


class LicenseScanner:
    """Matches compiled templates against a text, skipping any whose mandatory words are not all present."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._automata = [
            (template.label, template.kind, TemplateAutomaton(template.markup))
            for template in templates
        ]
        self._mandatory = frozenset(
            word for *_, automaton in self._automata for word in automaton.mandatory
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str, str]], float]:
        """Return a UTF-8 text's word count, its matches, and the fraction of words covered by any match."""
        words = split_words(text)
        present_words = self._mandatory.intersection(words)
        matches = sorted(
            (start, end - start, label, kind)
            for label, kind, automaton in self._automata
            if automaton.mandatory <= present_words
            for start, end in automaton.find(words)
        )
        if not matches:
            return len(words), [], 0.0
        grant_starts = {start for start, *_, kind in matches if kind == GRANT}
        matches = [
            match
            for match in matches
            if match[3] != FRAGMENT or match[0] not in grant_starts
        ]
        is_covered = np.zeros(len(words), bool)
        for start, length, *_ in matches:
            is_covered[start : start + length] = True
        return len(words), matches, is_covered.mean()
