"""Licence detection by matching digests of canonical licence texts."""
