"""Operators that preprocess a text corpus for LLM training. The rest of the library does not depend on them.

All operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are always read in full,
  so a task's memory usage is proportional to its longest text.
- An empty input produces an empty result with the usual schema.
- Columns that an operator does not use are passed through or ignored, regardless of their names.
  An input column with the same name as an output column is overwritten, as with ``withColumn``.
- Ids may be null or duplicated. Every input row is evaluated, and null ids sort last when choosing
  which row of a group to keep.
"""

from fleetgauge.workspace import register_module_by_value

register_module_by_value(__name__)
