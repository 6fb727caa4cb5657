"""Detect and redact personally identifiable information (PII) in Spark SQL, without a shuffle.

Permissive regexes generate overlapping spans (``candidates``). Spans that pass format validation
are always accepted. Gradient-boosted trees classify the rest by format and context (``model``),
and ``redaction`` applies both stages.
"""
