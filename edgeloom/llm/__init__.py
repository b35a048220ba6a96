"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

from edgeloom.llm.boilerplate import remove_boilerplate
from edgeloom.llm.extraction import extract_text
from edgeloom.llm.fingerprints import Fingerprinter
from edgeloom.llm.language import fit_languages, identify_language
from edgeloom.llm.mixing import Level, mix_sources
from edgeloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from edgeloom.llm.packing import assemble_sequences, pack_documents
from edgeloom.llm.personal_data import find_personal_data, fit_span_classifier, redact
from edgeloom.llm.search import top_k
from edgeloom.llm.url_filter import judge_urls

__all__ = [
    "Fingerprinter",
    "Level",
    "assemble_sequences",
    "drop_near_duplicates",
    "extract_text",
    "find_personal_data",
    "fit_languages",
    "fit_span_classifier",
    "identify_language",
    "judge_urls",
    "mix_sources",
    "near_duplicate_classes",
    "pack_documents",
    "redact",
    "remove_boilerplate",
    "top_k",
]
