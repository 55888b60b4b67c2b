"""Text preprocessing for language model training: filtering, deduplication, scoring and encoding.

Document operators read only `doc_id` and `text`. Unless documented otherwise, each returns one row
per input row, with `doc_id`, its output columns, and the original input row in a struct named
`document`. Other input columns can therefore have any name, and IDs may be null or duplicated.
"""
