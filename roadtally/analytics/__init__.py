"""Reports, traffic studies, diagnostics and models, each implemented as a DataFrame transformation."""
