"""Prepare text corpora for language model training: extract, filter, deduplicate, score, pack and shard.

Operators take a DataFrame with ``doc_id`` and ``text`` unless documented otherwise. Null text is treated as
empty, text is never truncated, and empty input produces an empty result with the usual schema.
"""

from keepline.runtime import register_modules_by_value

register_modules_by_value(__name__)
