"""Text corpus preparation for language model training: extraction, filtering, deduplication and encoding."""

from tillflow.session import register_module_by_value

register_module_by_value(__name__)
