"""Coded values stored as data in the clinic tables.

The clinic stores its codes as Chinese text; the English names here are only
for readability in code. The values must match the stored data exactly.
"""

# time_slot values, in the order a day runs: morning, afternoon, evening
MORNING = "上午"
AFTERNOON = "下午"
EVENING = "晚上"
SLOTS = (MORNING, AFTERNOON, EVENING)

# registration.visit_status: waiting, visited, cancelled
WAITING = "待就诊"
VISITED = "已就诊"
CANCELLED = "已取消"

# payment.fee_type: registration fee, drug charge, examination charge
FEE_REGISTRATION = "挂号费"
FEE_DRUG = "药品费"
FEE_CHECK = "检查费"

# payment.pay_status: paid, pending (billed by a save), unpaid (billed by triggers)
PAID = "已支付"
PENDING = "待支付"
UNPAID = "未支付"

# payment.pay_method: insurance, pending, wechat (trigger billing)
METHOD_INSURANCE = "医保支付"
METHOD_PENDING = "待支付"
METHOD_WECHAT = "微信支付"

# doctor.status: active, left
ACTIVE = "在职"
LEFT = "离职"

# check_detail.result meaning "not performed, not billed"; also the empty-remark placeholder
NONE_RESULT = "无"

# account roles
ROLE_ADMIN = "admin"
ROLE_DOCTOR = "doctor"
ROLE_PATIENT = "patient"

# fixed insurance share of the registration fee
REGISTRATION_RATE = 0.8

# display fallbacks: unknown doctor, no department, unknown date, unknown slot,
# unfinished examination result, missing drug
UNKNOWN_DOCTOR = "未知医生"
NO_DEPARTMENT = "-"
UNKNOWN_DATE = "未知日期"
UNKNOWN_SLOT = "未知时间段"
UNFINISHED = "未完成"
MISSING_DRUG = "N/A"

# weekday labels, Monday first, and the label of the calendar's first day ("today")
WEEKDAYS = ("周一", "周二", "周三", "周四", "周五", "周六", "周日")
TODAY = "今天"

# fixed invoice code printed on every invoice
INVOICE_CODE = "144001900111"

# default roster for active doctors without a template: general clinic room Z001
DEFAULT_ROOM = "综合诊室 Z001"
