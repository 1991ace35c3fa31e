"""DataFrame operators. Each takes and returns DataFrames; analytic ones take
``keys`` so that one call covers many series (company, branch, family...)."""
