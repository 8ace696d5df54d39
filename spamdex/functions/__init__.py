"""Column expressions: tokenizers, hashes, labels and renderers."""

from spamdex.functions.hashing import java_bucket, java_string_hash
from spamdex.functions.labels import holdout_side, md5_bucket, path_label
from spamdex.functions.tokens import classifier_tokens, index_tokens, space_split

__all__ = [
    "classifier_tokens",
    "holdout_side",
    "index_tokens",
    "java_bucket",
    "java_string_hash",
    "md5_bucket",
    "path_label",
    "space_split",
]
