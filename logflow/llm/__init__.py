"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

Nothing else in the library depends on this package.
"""

from logflow.scripting.shipping import register_modules_by_value

register_modules_by_value(__name__)
