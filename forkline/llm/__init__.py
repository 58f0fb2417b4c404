"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- rows with the same `doc_id` and `text` are treated as one document and all get the same result;
- rows that share only the `doc_id` are distinct documents, ordered by text hash;
- a null `doc_id` sorts last;
- other columns pass through, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.
"""
