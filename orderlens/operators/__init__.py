"""DataFrame → DataFrame operators: documents, archive, reports, downloads,
run accounting and order analytics."""
