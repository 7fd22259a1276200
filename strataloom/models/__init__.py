"""Language model steps. The caller supplies the model; :mod:`strataloom.models.offline` provides stubs for dry runs."""
