from orderscope.functions.fold import fold_ascii
from orderscope.functions.text import (
    ALIAS_RULES,
    STOP_WORDS,
    TOKEN_VARIANTS,
    count_like_hits,
    drop_stop_words,
    expand_tokens,
    facility_alias,
    fold_unstripped,
    like_contains,
    normalize_folded,
    normalize_text,
    search_blob,
    tokenize,
)

__all__ = [
    "ALIAS_RULES", "STOP_WORDS", "TOKEN_VARIANTS", "count_like_hits", "drop_stop_words",
    "expand_tokens", "facility_alias", "fold_ascii", "fold_unstripped", "like_contains",
    "normalize_folded", "normalize_text", "search_blob", "tokenize",
]
