"""MinHash fingerprints: signatures of a few hundred bytes per text, used to estimate Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, size, substring, zip_with

from edgeloom.llm.kernels.minhash import minhash
from edgeloom.llm.similarity import SLOT_BYTES, SimilarityConfig, with_classes


class Fingerprinter:
    """Compute MinHash fingerprints using `bands * band_slots` hash permutations of a text's word shingle set.

    Text is split on whitespace and lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, so null, empty and blank texts share a fingerprint. Long texts are not
    truncated. Fingerprints are comparable only if they were computed with the same settings.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        bands: int = 25,
        band_slots: int = 5,
        seed: int = 0,
    ):
        self._measure = SimilarityConfig(
            minhash, False, shingle_words, bands, band_slots, seed
        )
        self._slots = bands * band_slots

    def fingerprint(self, text: Column) -> Column:
        """Return a text's fingerprint as a binary value. Identical texts have identical fingerprints."""
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column) -> Column:
        """Return an array of fingerprints. This is cheaper than separate calls when nearby rows share texts."""
        return self._measure.signatures(*texts)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of slots that match between two fingerprints."""
        slot_starts = sequence(lit(1), lit(self._slots * SLOT_BYTES), lit(SLOT_BYTES))

        def find_matching_slots(a: Column, b: Column) -> Column:
            return F.filter(
                slot_starts,
                lambda pos: substring(a, pos, SLOT_BYTES)
                == substring(b, pos, SLOT_BYTES),
            )

        # Wrap the fingerprints in arrays so each is evaluated once rather than once per slot.
        return (
            size(zip_with(array(left), array(right), find_matching_slots)[0])
            / self._slots
        )

    def with_classes(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Add `class_id`, the minimum id in each connected component of near-duplicate documents.

        Texts whose fingerprints share an LSH band are candidate pairs, and are linked if their exact Jaccard
        similarity is at least `threshold`. The default bands miss one in 20,000 pairs at 0.8, and almost
        none above that. Every row is retained and clustered by its text, even if its id is null or duplicated.
        A component with only null ids gets a null `class_id`. An existing `class_id` column is overwritten.
        """
        return with_classes(docs, self._measure, threshold, id_column, text_column)
