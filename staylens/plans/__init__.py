"""Query planning helpers: size estimation and staging of intermediate results for reuse."""
