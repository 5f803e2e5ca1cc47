"""Analysis of merchant ordering patterns and fulfilment issues."""
