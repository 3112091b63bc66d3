"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- Each input row produces one output row, including duplicate rows and rows with null or duplicate ids.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Empty input produces empty output.
- Other columns are never read, regardless of their names. Reports drop them and filters preserve them.
"""
