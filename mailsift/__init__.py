"""mailsift: Spark jobs that prepare a labelled e-mail dataset.

Raw messages become a ten-column feature table (date parts, links, sender
domain, sender, title, body, label) with an audit copy of incomplete rows;
campaign metadata is normalised, imputed, pruned and scrubbed, with a
missing-value report before and after. Every step is a ``DataFrame ->
DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
