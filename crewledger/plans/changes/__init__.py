"""Jobs that apply changes to the workforce tables, enforcing their audit and guard rules."""
