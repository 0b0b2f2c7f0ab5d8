SELECT * FROM admitted WHERE state_stepper IN ('agendado', 'en obra')
