"""DataFrame-to-DataFrame operators.  ``feed_id`` is the first key of every
join, window and grouping over feed tables, so feeds never mix."""
